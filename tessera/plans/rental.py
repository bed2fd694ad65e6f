"""Rental-business analytics over films, copies, rentals, payments and customers."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.dates import duration_seconds
from tessera.functions.numeric import int_div, rounded_ratio
from tessera.functions.text import contains_ignore_case, join_name, whole_word
from tessera.operators.joins import attach_row
from tessera.operators.profile import key_uniqueness
from tessera.operators.ranking import top_k, top_n_per_group
from tessera.operators.reshape import pivot_ranked
from tessera.operators.text import char_frequency
from tessera.plans.rental_facts import (distinct_films_per_customer, payments_per_customer,
                                        payments_per_rental, rental_facts, rentals_per_copy,
                                        rentals_per_film)

MONEY = T.DecimalType(18, 2)


def _ntz(moment: dt.datetime):
    """A timestamp literal without time zone (no session or process zone applies)."""
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


# --- catalogue searches -------------------------------------------------------------------

def never_rented_films(film: DataFrame, inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Films none of whose copies appears in any rental row; films without copies included."""
    rented_copies = rental.select("inventory_id").distinct()
    rented_films = inventory.join(rented_copies, "inventory_id", "left_semi").select("film_id")
    return film.join(rented_films, "film_id", "left_anti").select("film_id", "title")


def never_rented_copies(inventory: DataFrame, rental: DataFrame, film: DataFrame) -> DataFrame:
    """Copies whose inventory_id appears in no rental row, with film title (NULL if unknown)."""
    unrented = inventory.join(rental.select("inventory_id").distinct(), "inventory_id",
                              "left_anti")
    return (unrented.join(film.select("film_id", "title"), "film_id", "left")
            .select("inventory_id", "film_id", "store_id", "title"))


def actors_without_rating(actor: DataFrame, film_actor: DataFrame, film: DataFrame,
                          rating: str = "R") -> DataFrame:
    """Actors linked to no film of ``rating``; actors in no film included."""
    rated = film.where(F.col("rating") == rating).select("film_id")
    in_rated = film_actor.join(rated, "film_id", "left_semi").select("actor_id")
    return actor.join(in_rated, "actor_id", "left_anti").select("actor_id", "first_name",
                                                                 "last_name")


def film_title_whole_word(film: DataFrame, word: str = "love") -> DataFrame:
    """Films whose title holds ``word`` bounded by spaces or the title ends, any case."""
    return film.where(whole_word(F.col("title"), word)).select("film_id", "title")


def film_catalog_search(film: DataFrame, text: str = "dog", before_year: int = 2005
                        ) -> DataFrame:
    """Films whose title contains ``text`` (any case) released before ``before_year``."""
    return (film.where(contains_ignore_case(F.col("title"), text)
                       & (F.col("release_year") < before_year))
            .select("film_id", "title", "release_year"))


def renter_name_search(renter: DataFrame, prefix: str = "M") -> DataFrame:
    """Customers whose last name starts with ``prefix`` (case-sensitive), names upper-cased."""
    return (renter.where(F.col("last_name").startswith(prefix))
            .select("customer_id", F.upper("first_name").alias("first_name_upper"),
                    F.upper("last_name").alias("last_name_upper")))


def renter_name_letter_search(renter: DataFrame, prefix: str = "M", letter: str = "a",
                              position: int = 2) -> DataFrame:
    """Customers by last-name prefix and by the letter (in any case) at a first-name position."""
    at = F.substring("first_name", position, 1)
    return (renter.where(F.col("last_name").startswith(prefix)
                         & at.isin(letter.lower(), letter.upper()))
            .select("customer_id", "first_name", "last_name"))


def rental_key_uniqueness(rental: DataFrame) -> DataFrame:
    """Rental ids on more than one feed row, telling pure repeats from versions."""
    return key_uniqueness(rental, "rental_id")


def film_description_char_frequency(film: DataFrame) -> DataFrame:
    """Case-sensitive character counts over all non-NULL film descriptions."""
    return char_frequency(film, "description")


# --- customers ------------------------------------------------------------------------------

def customer_rental_duration(current: DataFrame) -> DataFrame:
    """Mean seconds from rental to return per customer, over returned rentals."""
    returned = current.where(F.col("return_date").isNotNull())
    seconds = duration_seconds(F.col("rental_date"), F.col("return_date"))
    return returned.groupBy("customer_id").agg(
        (F.sum(seconds).cast("double") / F.count(seconds)).alias("avg_duration_seconds"),
        F.count(F.lit(1)).alias("returned_rentals"))


def customer_revenue(renter: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments and total paid per renter; renters who never paid have 0 and NULL."""
    per_customer = payments_per_customer(payments)
    out = renter.select("customer_id", "first_name", "last_name").join(
        per_customer, "customer_id", "left")
    return (out.select("customer_id", "first_name", "last_name",
                       F.coalesce("payments", F.lit(0)).cast("long").alias("payments"),
                       F.col("total_paid").cast(MONEY).alias("total_paid"))
            .orderBy(F.desc("payments"), F.asc("customer_id")))


def customer_top_categories(current: DataFrame, inventory: DataFrame, film: DataFrame,
                            links: DataFrame, n: int = 3, pad: bool = False) -> DataFrame:
    """Each customer's ``n`` most-rented categories as columns ``category_1..n``.

    Ties go to the smaller name.  Customers with fewer than ``n`` categories
    are left out unless ``pad`` is set, which leaves the missing ranks NULL.
    """
    per_film = (rental_facts(current.select("inventory_id", "customer_id"), inventory, film)
                .groupBy("customer_id", "film_id").agg(F.count(F.lit(1)).alias("k")))
    per_cat = (per_film.join(links, "film_id").groupBy("customer_id", "name")
               .agg(F.sum("k").alias("rentals")))
    ranked = top_n_per_group(per_cat, ["customer_id"], [F.desc("rentals"), F.asc("name")], n)
    return pivot_ranked(ranked, ["customer_id"], "rank", "name", list(range(1, n + 1)),
                        "category", require_all=not pad)


def city_rentals_per_customer(current: DataFrame, renter: DataFrame, address: DataFrame
                              ) -> DataFrame:
    """Rentals, distinct customers and whole rentals per customer by city name.

    Rentals are counted per customer before the customer and address joins,
    so a customer with a large share of rentals is one row at the join.
    Rentals whose customer, address or city is unknown form the NULL city.
    """
    per_customer = current.groupBy("customer_id").agg(F.count(F.lit(1)).alias("k"))
    geo = renter.select("customer_id", "address_id").join(
        address.select("address_id", "city"), "address_id", "left")
    located = per_customer.join(geo, "customer_id", "left")
    out = located.groupBy("city").agg(F.sum("k").alias("rentals"),
                                      F.count(F.lit(1)).alias("customers"))
    return out.withColumn("rentals_per_customer",
                          int_div(F.col("rentals"), F.col("customers")).cast("long"))


def top_customers(current: DataFrame, inventory: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the most distinct films; ties to the smaller id."""
    counts = distinct_films_per_customer(current, inventory)
    best = top_k(counts, k, [F.desc("distinct_films"), F.asc("customer_id")])
    return best.select("rank", "customer_id", "distinct_films")


def top_customer_payments(current: DataFrame, inventory: DataFrame, payments: DataFrame,
                          k: int = 10) -> DataFrame:
    """Mean payment and paid-rental count of the top ``k`` customers.

    A payment counts when its rental_id is one of the customer's current
    rentals, whoever paid; a rental paid twice counts twice.
    """
    top = top_customers(current, inventory, k).select("customer_id")
    # At most k customers: a proven bound for the broadcast.
    their = current.select("rental_id", "customer_id").join(F.broadcast(top), "customer_id")
    paid = their.join(payments.select("rental_id", "amount"), "rental_id")
    per = paid.groupBy("customer_id").agg(F.avg(F.col("amount").cast("double")).alias("avg_payment"),
                                          F.count(F.lit(1)).alias("paid_rentals"))
    return (top.join(per, "customer_id", "left")
            .select("customer_id", "avg_payment",
                    F.coalesce("paid_rentals", F.lit(0)).cast("long").alias("paid_rentals")))


def high_spend_customers(renter: DataFrame, current: DataFrame, payments: DataFrame,
                         threshold: float = 100) -> DataFrame:
    """Renters whose rentals brought in more than ``threshold`` in payments."""
    per_rental = payments_per_rental(payments)
    owned = per_rental.join(current.select("rental_id", "customer_id"), "rental_id")
    per_customer = owned.groupBy("customer_id").agg(F.sum("paid").alias("revenue"))
    big = per_customer.where(F.col("revenue") > F.lit(threshold))
    return (renter.select("customer_id", "first_name", "last_name").join(big, "customer_id")
            .select("customer_id", "first_name", "last_name",
                    F.col("revenue").cast(MONEY).alias("revenue")))


def frequent_renters(current: DataFrame, inventory: DataFrame, renter: DataFrame,
                     threshold: int = 10, domain: str | None = None) -> DataFrame:
    """Renters with more than ``threshold`` distinct films, optionally of one email domain."""
    counts = distinct_films_per_customer(current, inventory).where(
        F.col("distinct_films") > threshold)
    people = renter.select("customer_id", join_name(F.col("first_name"), F.col("last_name"))
                           .alias("full_name"), "email")
    if domain:
        people = people.where(F.lower(F.trim("email")).endswith("@" + domain.lower()))
    return people.join(counts, "customer_id").select("customer_id", "full_name", "email",
                                                      "distinct_films")


def _renters_of(renter: DataFrame, customers: DataFrame) -> DataFrame:
    return renter.join(customers, "customer_id", "left_semi").select(
        "customer_id", "first_name", "last_name")


def customers_by_film_criteria(current: DataFrame, inventory: DataFrame, film: DataFrame,
                               links: DataFrame, renter: DataFrame,
                               categories: Sequence[str] = ("Action", "Comedy"),
                               min_cost: float = 20) -> DataFrame:
    """Renters of a film costing over ``min_cost`` to replace in one of ``categories``.

    The cost test applies to every listed category.
    """
    films = (film.where(F.col("replacement_cost") > F.lit(min_cost)).select("film_id")
             .join(links.where(F.col("name").isin(list(categories))), "film_id", "left_semi"))
    copies = inventory.join(films, "film_id", "left_semi").select("inventory_id")
    customers = current.join(copies, "inventory_id", "left_semi").select("customer_id").distinct()
    return _renters_of(renter, customers)


def customers_without_category(renter: DataFrame, current: DataFrame, inventory: DataFrame,
                               film: DataFrame, links: DataFrame, category: str = "Horror"
                               ) -> DataFrame:
    """Renters with no current rental of a film in ``category``; non-renters included."""
    films = (film.select("film_id")
             .join(links.where(F.col("name") == category), "film_id", "left_semi"))
    copies = inventory.join(films, "film_id", "left_semi").select("inventory_id")
    customers = current.join(copies, "inventory_id", "left_semi").select("customer_id").distinct()
    return renter.join(customers, "customer_id", "left_anti").select(
        "customer_id", "first_name", "last_name")


def customers_of_actor(actor: DataFrame, film_actor: DataFrame, current: DataFrame,
                       inventory: DataFrame, renter: DataFrame, actor_id: int = 1
                       ) -> DataFrame:
    """Renters of any film featuring ``actor_id``, listed once each."""
    films = (film_actor.where(F.col("actor_id") == actor_id)
             .join(actor.select("actor_id"), "actor_id", "left_semi").select("film_id"))
    copies = inventory.join(films, "film_id", "left_semi").select("inventory_id")
    customers = current.join(copies, "inventory_id", "left_semi").select("customer_id").distinct()
    return _renters_of(renter, customers)


# --- films ------------------------------------------------------------------------------

def _film_rentals(current: DataFrame, inventory: DataFrame, film: DataFrame,
                  film_columns: Sequence[str] = ()) -> DataFrame:
    """``(film_id, rentals, *film_columns)`` for films with current rentals."""
    return rentals_per_film(current, inventory).join(
        film.select("film_id", *film_columns), "film_id")


def rentals_by_rating(current: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """Rentals per film rating; rented films without a rating form the NULL row."""
    per_film = _film_rentals(current, inventory, film, ["rating"])
    return per_film.groupBy("rating").agg(F.sum("rentals").cast("long").alias("rentals"))


def mean_rentals_per_film(current: DataFrame, inventory: DataFrame) -> DataFrame:
    """Rented films, their rentals, and the mean rentals per rented film."""
    per_film = rentals_per_film(current, inventory)
    return per_film.agg(F.count(F.lit(1)).alias("rented_films"),
                        F.sum("rentals").cast("long").alias("rentals")).select(
        "rented_films", F.coalesce("rentals", F.lit(0)).cast("long").alias("rentals"),
        (F.col("rentals") / F.col("rented_films")).alias("mean_rentals_per_film"))


def film_vs_average(current: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """Rentals per rented film flagged 'True' when strictly above the mean rented film."""
    per_film = _film_rentals(current, inventory, film, ["title"])
    mean = per_film.agg(F.avg("rentals").alias("_mean"))
    return (attach_row(per_film, mean)
            .select("film_id", "title", F.col("rentals").cast("long").alias("rentals"),
                    F.when(F.col("rentals") > F.col("_mean"), "True").otherwise("False")
                    .alias("above_average")))


def popular_films_out_of_stock(current: DataFrame, inventory: DataFrame, film: DataFrame
                               ) -> DataFrame:
    """Films rented more than the mean rented film with every copy out now.

    A copy is out when it has a current rental with no return date.
    """
    per_film = _film_rentals(current, inventory, film, ["title"])
    popular = attach_row(per_film, per_film.agg(F.avg("rentals").alias("_mean"))).where(
        F.col("rentals") > F.col("_mean"))
    out_copies = current.where(F.col("return_date").isNull()).select("inventory_id").distinct()
    copy_state = (inventory.select("inventory_id", "film_id")
                  .join(out_copies.withColumn("_out", F.lit(1)), "inventory_id", "left"))
    in_stock = copy_state.where(F.col("_out").isNull()).select("film_id")
    return (popular.join(in_stock, "film_id", "left_anti")
            .select("film_id", "title", F.col("rentals").cast("long").alias("rentals")))


def category_top_films(current: DataFrame, inventory: DataFrame, film: DataFrame,
                       links: DataFrame, payments: DataFrame, n: int = 5) -> DataFrame:
    """Top ``n`` rented films per category with rental count and payment revenue.

    Payments are summed per rental before they meet the rentals, and rentals
    per copy before the copy and film joins.
    """
    per_rental = payments_per_rental(payments)
    facts = current.select("rental_id", "inventory_id").join(per_rental, "rental_id", "left")
    per_copy = facts.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("k"),
                                                 F.sum("paid").alias("paid"))
    per_film = (per_copy.join(inventory.select("inventory_id", "film_id"), "inventory_id")
                .groupBy("film_id").agg(F.sum("k").alias("rentals"), F.sum("paid").alias("paid"))
                .join(film.select("film_id", "title"), "film_id"))
    per_cat = per_film.join(links.select("film_id", F.col("name").alias("category")), "film_id")
    ranked = top_n_per_group(per_cat, ["category"], [F.desc("rentals"), F.asc("film_id")], n)
    return ranked.select("category", "rank", "film_id", "title",
                         F.col("rentals").cast("long").alias("rentals"),
                         F.coalesce(F.col("paid"), F.lit(0)).cast(MONEY).alias("revenue"))


def trailing_top_films(current: DataFrame, inventory: DataFrame, film: DataFrame,
                       as_of: dt.datetime = dt.datetime(2025, 1, 1), days: int = 90,
                       k: int = 10) -> DataFrame:
    """The ``k`` most-rented titles with rental_date after ``as_of`` minus ``days``.

    Later rows are not cut.  Titles are grouped exactly as stored.
    """
    since = as_of - dt.timedelta(days=days)
    recent = current.where(F.col("rental_date") > _ntz(since))
    per_title = (_film_rentals(recent, inventory, film, ["title"])
                 .groupBy("title").agg(F.sum("rentals").cast("long").alias("rentals")))
    return top_k(per_title, k, [F.desc("rentals"), F.asc("title")]).select(
        "rank", "title", "rentals")


def film_stock(film: DataFrame, inventory: DataFrame) -> DataFrame:
    """Copies per film (0 when none) and whether the film has the fewest copies."""
    per_film = inventory.groupBy("film_id").agg(F.count(F.lit(1)).alias("copies"))
    stock = (film.select("film_id", "title").join(per_film, "film_id", "left")
             .withColumn("copies", F.coalesce("copies", F.lit(0)).cast("long")))
    lowest = stock.agg(F.min("copies").alias("_min"))
    return attach_row(stock, lowest).select(
        "film_id", "title", "copies", (F.col("copies") == F.col("_min")).alias("is_lowest"))


def unreturned_rentals(current: DataFrame, inventory: DataFrame) -> DataFrame:
    """Current rentals with no return date whose copy exists."""
    return (current.where(F.col("return_date").isNull())
            .join(inventory.select("inventory_id", "film_id", "store_id"), "inventory_id")
            .select("rental_id", "inventory_id", "film_id", "store_id", "customer_id",
                    "rental_date"))


def busy_ratings_in_year(current: DataFrame, inventory: DataFrame, film: DataFrame,
                         year: int = 2022, threshold: int = 50) -> DataFrame:
    """Ratings with more than ``threshold`` rentals starting in ``year``.

    The year is a half-open timestamp range, which the scan can use.
    """
    start = dt.datetime(year, 1, 1)
    end = dt.datetime(year + 1, 1, 1)
    in_year = current.where((F.col("rental_date") >= _ntz(start))
                            & (F.col("rental_date") < _ntz(end)))
    per_film = _film_rentals(in_year, inventory, film, ["rating"])
    out = (per_film.where(F.col("rating").isNotNull()).groupBy("rating")
           .agg(F.sum("rentals").cast("long").alias("rentals")))
    return out.where(F.col("rentals") > threshold)


def long_duration_categories(film: DataFrame, links: DataFrame,
                             ratings: Sequence[str] = ("G", "PG"), threshold: float = 5
                             ) -> DataFrame:
    """Categories whose films of ``ratings`` have a mean rental_duration above ``threshold``.

    The test uses the exact mean; the published mean is rounded to 2 decimals.
    """
    rated = film.where(F.col("rating").isin(list(ratings))).select("film_id", "rental_duration")
    pairs = links.select("film_id", F.col("name").alias("category")).distinct().join(
        rated, "film_id")
    per = pairs.groupBy("category").agg(F.sum("rental_duration").alias("_sum"),
                                        F.count(F.lit(1)).alias("films"))
    return (per.where(F.col("_sum") > F.lit(threshold) * F.col("films"))
            .select("category", rounded_ratio(F.col("_sum"), F.col("films"), 2)
                    .alias("avg_rental_duration"), "films"))


def top_categories(current: DataFrame, inventory: DataFrame, links: DataFrame, k: int = 5
                   ) -> DataFrame:
    """The ``k`` most-rented categories; a film in two categories counts for both."""
    per_film = rentals_per_film(current, inventory)
    per_cat = (per_film.join(links, "film_id").groupBy(F.col("name").alias("category"))
               .agg(F.sum("rentals").cast("long").alias("rentals")))
    return top_k(per_cat, k, [F.desc("rentals"), F.asc("category")]).select(
        "rank", "category", "rentals")


# --- stores ------------------------------------------------------------------------------

def store_lost_inventory_cost(film: DataFrame, inventory: DataFrame, current: DataFrame
                              ) -> DataFrame:
    """Replacement cost of copies not back in store per store; never-rented copies count.

    A copy contributes one row per open current rental, or one row when it
    was never rented.
    """
    per_copy = current.groupBy("inventory_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("return_date").isNull()).alias("_open"))
    rows = (inventory.select("inventory_id", "film_id", "store_id")
            .join(per_copy, "inventory_id", "left")
            .withColumn("_rows", F.when(F.col("_n").isNull(), F.lit(1)).otherwise(F.col("_open")))
            .where(F.col("_rows") > 0))
    costed = rows.join(film.select("film_id", "replacement_cost"), "film_id")
    return costed.groupBy("store_id").agg(
        F.sum(F.col("replacement_cost") * F.col("_rows")).cast(MONEY)
        .alias("total_replacement_cost"))


def store_list_revenue(current: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """Rentals valued at the film's rental rate, credited to the rented copy's store."""
    per_copy = rentals_per_copy(current)
    valued = (per_copy.join(inventory.select("inventory_id", "film_id", "store_id"),
                            "inventory_id")
              .join(film.select("film_id", "rental_rate"), "film_id"))
    return valued.groupBy("store_id").agg(
        F.sum("rentals").cast("long").alias("rentals"),
        F.sum(F.col("rental_rate") * F.col("rentals")).cast(MONEY).alias("list_revenue"))


def store_payments(payments: DataFrame, renter: DataFrame) -> DataFrame:
    """Payments credited to the paying customer's home store."""
    per_customer = payments_per_customer(payments)
    homed = per_customer.join(renter.select("customer_id", "store_id"), "customer_id")
    return homed.groupBy("store_id").agg(
        F.sum("payments").cast("long").alias("payments"),
        F.sum("total_paid").cast(MONEY).alias("total_payments"))


def store_revenue_gap(list_revenue: DataFrame, payments_by_store: DataFrame) -> DataFrame:
    """List revenue by copy store against payments by home store; missing sides are 0."""
    both = list_revenue.select("store_id", "list_revenue").join(
        payments_by_store.select("store_id", "total_payments"), "store_id", "full")
    zero = F.lit(0).cast(MONEY)
    lr = F.coalesce("list_revenue", zero)
    tp = F.coalesce("total_payments", zero)
    return both.select("store_id", lr.alias("list_revenue"), tp.alias("total_payments"),
                       (tp - lr).cast(MONEY).alias("gap"), ((tp - lr) > 0).alias("payments_exceed"))


def _copy_rental_payment_rows(current: DataFrame, payments: DataFrame) -> DataFrame:
    """Per current rental: its duration and the number of rows it gives with its payments."""
    per_rental = payments_per_rental(payments)
    return (current.select("rental_id", "inventory_id",
                           duration_seconds(F.col("rental_date"), F.col("return_date"))
                           .alias("_dur"))
            .join(per_rental, "rental_id", "left"))


def store_duration_revenue(inventory: DataFrame, current: DataFrame, payments: DataFrame
                           ) -> DataFrame:
    """Mean rental duration and payment total per store of the rented copy.

    Rows are copies x current rentals x payments; a rental paid k times
    weighs k in the mean.  Everything is reduced per rental, then per copy,
    before the store grouping.
    """
    rentals = _copy_rental_payment_rows(current, payments)
    w = F.greatest(F.coalesce("n_payments", F.lit(0)), F.lit(1))
    per_copy = rentals.groupBy("inventory_id").agg(
        F.sum(F.when(F.col("_dur").isNotNull(), F.col("_dur") * w)).alias("_dsum"),
        F.sum(F.when(F.col("_dur").isNotNull(), w)).alias("_dn"),
        F.sum("paid").alias("_paid"))
    per_store = (inventory.select("inventory_id", "store_id").join(per_copy, "inventory_id", "left")
                 .groupBy("store_id").agg(F.sum("_dsum").alias("_dsum"), F.sum("_dn").alias("_dn"),
                                          F.sum("_paid").alias("_paid")))
    return per_store.select(
        "store_id", (F.col("_dsum").cast("double") / F.col("_dn"))
        .alias("avg_duration_seconds"), F.col("_paid").cast(MONEY).alias("total_revenue"))


def store_seasonal_activity(inventory: DataFrame, current: DataFrame, payments: DataFrame,
                            months: Sequence[int] = (4, 5, 6)) -> DataFrame:
    """As :func:`store_duration_revenue`, keeping only payments made in ``months``."""
    seasonal = payments.where(F.month("payment_date").isin(list(months)))
    per_rental = payments_per_rental(seasonal)
    rows = (current.select("rental_id", "inventory_id",
                           duration_seconds(F.col("rental_date"), F.col("return_date"))
                           .alias("_dur"))
            .join(per_rental, "rental_id")
            .join(inventory.select("inventory_id", "store_id"), "inventory_id"))
    w = F.col("n_payments")
    per_store = rows.groupBy("store_id").agg(
        F.sum(F.when(F.col("_dur").isNotNull(), F.col("_dur") * w)).alias("_dsum"),
        F.sum(F.when(F.col("_dur").isNotNull(), w)).alias("_dn"),
        F.sum("paid").alias("_paid"))
    return per_store.select(
        "store_id", (F.col("_dsum").cast("double") / F.col("_dn"))
        .alias("avg_duration_seconds"), F.col("_paid").cast(MONEY).alias("total_revenue"))


def store_performance(inventory: DataFrame, current: DataFrame, film: DataFrame,
                      renter: DataFrame, payments: DataFrame) -> DataFrame:
    """Per store: rows of copies x current rentals, their rental rates, and mean payment.

    A never-rented copy counts as one row.  The mean payment is over
    payments whose customer has this home store.
    """
    per_copy = rentals_per_copy(current)
    rows = (inventory.select("inventory_id", "film_id", "store_id")
            .join(per_copy, "inventory_id", "left")
            .withColumn("_rows", F.coalesce("rentals", F.lit(1)))
            .join(film.select("film_id", "rental_rate"), "film_id", "left"))
    per_store = rows.groupBy("store_id").agg(
        F.sum("_rows").cast("long").alias("total_rentals"),
        F.sum(F.when(F.col("rental_rate").isNotNull(), F.col("_rows"))).alias("_rated"),
        F.sum(F.col("rental_rate") * F.col("_rows")).alias("_revenue"))
    paid = (payments_per_customer(payments).join(renter.select("customer_id", "store_id"),
                                                 "customer_id")
            .groupBy("store_id").agg(F.sum("payments").alias("_pn"),
                                     F.sum("total_paid").alias("_psum")))
    return (per_store.join(paid, "store_id", "left")
            .select("store_id", "total_rentals",
                    (F.col("_revenue").cast("double") / F.col("_rated")).alias("avg_rental_rate"),
                    F.col("_revenue").cast(MONEY).alias("total_revenue"),
                    (F.col("_psum").cast("double") / F.col("_pn")).alias("avg_payment_amount")))


def payments_without_rental(payments: DataFrame, rental: DataFrame) -> DataFrame:
    """Payments whose rental_id is NULL or matches no rental row (any version)."""
    known = rental.select("rental_id").distinct()
    return payments.join(known, "rental_id", "left_anti").select(
        "payment_id", "customer_id", "rental_id")


def store_monthly_report(store: DataFrame, inventory: DataFrame, current: DataFrame,
                         film: DataFrame, payments: DataFrame) -> DataFrame:
    """Rentals, customers, revenue and open copies per store and month, named by city and manager.

    Rentals count in the month they began, payments in the month they were
    made, both for the store of the rented copy.  Customers are reduced to one
    row per store, month and customer before they are counted.
    """
    located = current.join(inventory.select("inventory_id", "film_id", "store_id"), "inventory_id")
    open_ = F.col("return_date").isNull()
    per_customer = (
        located.join(film.select("film_id", "rental_rate", "replacement_cost"), "film_id", "left")
        .groupBy("store_id", F.date_format("rental_date", "yyyy-MM").alias("month"), "customer_id")
        .agg(F.count(F.lit(1)).alias("rentals"), F.sum("rental_rate").alias("list_revenue"),
             F.count_if(open_).alias("open_rentals"),
             F.sum(F.when(open_, F.col("replacement_cost"))).alias("open_cost")))
    rented = per_customer.groupBy("store_id", "month").agg(
        F.count("customer_id").alias("customers_served"),
        *[F.sum(c).alias(c) for c in ("rentals", "list_revenue", "open_rentals", "open_cost")])
    paid = (payments.join(located.select("rental_id", "store_id"), "rental_id")
            .groupBy("store_id", F.date_format("payment_date", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("payment_revenue")))
    both = rented.join(paid, ["store_id", "month"], "full").join(
        store.select("store_id", "city", "manager"), "store_id", "left")
    kinds = {"rentals": T.LongType(), "customers_served": T.LongType(), "list_revenue": MONEY,
             "open_rentals": T.LongType(), "open_cost": MONEY, "payments": T.LongType(),
             "payment_revenue": MONEY}
    return both.where(F.col("month").isNotNull()).select("store_id", "city", "manager", "month", *[
        F.coalesce(F.col(c), F.lit(0)).cast(kind).alias(c) for c, kind in kinds.items()])
