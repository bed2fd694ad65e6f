"""Shared building blocks of the rental analytics.

* current rentals: the rental export is a change feed, so each rental's row
  with the greatest ``last_update`` is its current state;
* unique payments: repeated payment rows are identical copies;
* rental facts: current rentals joined to their copy (inventory) and film.

Fact tables are aggregated to the copy or film grain before they meet the
dimensions, so the large side of every dimension join is already reduced.
Join strategy is left to adaptive execution, which broadcasts a dimension
only after measuring it and otherwise shuffles both sides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.dedup import latest_by_key, one_per_key

RENTAL_COLUMNS = ["rental_id", "rental_date", "inventory_id", "customer_id", "return_date",
                  "staff_id", "last_update"]


def current_rentals(rental: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``rental_id``: its latest version.  ``columns`` limits what is carried."""
    cols = list(columns) if columns else RENTAL_COLUMNS
    return latest_by_key(rental, "rental_id", "last_update",
                         [c for c in cols if c not in ("rental_id", "last_update")])


def unique_payments(payment: DataFrame) -> DataFrame:
    """Payments with repeated rows counted once per ``payment_id``."""
    return one_per_key(payment, "payment_id")


def film_categories(film_category: DataFrame, category: DataFrame) -> DataFrame:
    """Distinct ``(film_id, category_id, name)`` links; repeated link rows count once.

    The genre table is small, but no bound on it is assumed: adaptive
    execution broadcasts it when its measured size allows.
    """
    links = film_category.select("film_id", "category_id").distinct()
    names = category.select("category_id", "name")
    return links.join(names, "category_id").select("film_id", "category_id", "name")


def rentals_per_copy(current: DataFrame) -> DataFrame:
    """``(inventory_id, rentals)`` over current rentals."""
    return current.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("rentals"))


def rentals_per_film(current: DataFrame, inventory: DataFrame) -> DataFrame:
    """``(film_id, rentals)``: current rentals of copies that exist, summed per film."""
    per_copy = rentals_per_copy(current)
    return (per_copy.join(inventory.select("inventory_id", "film_id"), "inventory_id")
            .groupBy("film_id").agg(F.sum("rentals").alias("rentals")))


def rental_facts(current: DataFrame, inventory: DataFrame, film: DataFrame | None = None,
                 film_columns: Sequence[str] = ()) -> DataFrame:
    """Current rentals joined to their copy and, optionally, film; unknown copies drop out."""
    facts = current.join(inventory.select("inventory_id", "film_id", "store_id"), "inventory_id")
    if film is not None:
        facts = facts.join(film.select("film_id", *film_columns), "film_id")
    return facts


def distinct_films_per_customer(current: DataFrame, inventory: DataFrame) -> DataFrame:
    """``(customer_id, distinct_films)`` over current rentals of known copies.

    Counted as distinct ``(customer, film)`` pairs first, so a customer with a
    large share of rentals is reduced to at most one row per film before the
    per-customer count.
    """
    pairs = (current.select("inventory_id", "customer_id")
             .join(inventory.select("inventory_id", "film_id"), "inventory_id")
             .select("customer_id", "film_id").distinct())
    return pairs.groupBy("customer_id").agg(F.count(F.lit(1)).alias("distinct_films"))


def payments_per_customer(payments: DataFrame) -> DataFrame:
    """``(customer_id, payments, total_paid, amount_sum)`` from unique payments."""
    return payments.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("total_paid"))


def payments_per_rental(payments: DataFrame) -> DataFrame:
    """``(rental_id, n_payments, paid)`` over payments that name a rental."""
    return (payments.where(F.col("rental_id").isNotNull()).groupBy("rental_id")
            .agg(F.count(F.lit(1)).alias("n_payments"), F.sum("amount").alias("paid")))
