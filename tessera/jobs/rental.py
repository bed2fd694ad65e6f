"""Rental analytics jobs over the exports in one folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.jobs.snapshot import DATABASE, current, store_snapshot
from tessera.plans import daily_rentals, demand, links, payment_checks
from tessera.plans import rental as plan
from tessera.plans import rental_history
from tessera.plans.rental_facts import film_categories, unique_payments
from tessera.session import pinned
from tessera.sources.readers import TableSet
from tessera.sources.sinks import (create_table_if_absent, ensure_database, save_table, table_location,
                                   write_table)
from tessera.streaming.state import has_state


def _t(spark: SparkSession, base_dir: str) -> TableSet:
    return TableSet(spark, base_dir)


def never_rented_films(spark: SparkSession, base_dir: str) -> DataFrame:
    """Films with no rental at all, films that never had a copy included."""
    t = _t(spark, base_dir)
    return plan.never_rented_films(t.film, t.inventory, t.rental)


def never_rented_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Physical copies that were never rented, with film title and store."""
    t = _t(spark, base_dir)
    return plan.never_rented_copies(t.inventory, t.rental, t.film)


def actors_without_rating(spark: SparkSession, base_dir: str, rating: str = "R") -> DataFrame:
    """Actors who appear in no film of the given rating (R by default)."""
    t = _t(spark, base_dir)
    return plan.actors_without_rating(t.actor, t.film_actor, t.film, rating)


def film_title_whole_word(spark: SparkSession, base_dir: str, word: str = "love") -> DataFrame:
    """Films whose title holds the given word as a whole word, in any case."""
    return plan.film_title_whole_word(_t(spark, base_dir).film, word)


def film_catalog_search(spark: SparkSession, base_dir: str, text: str = "dog",
                        before_year: int = 2005) -> DataFrame:
    """Films whose title contains the given text in any case, released before a year."""
    return plan.film_catalog_search(_t(spark, base_dir).film, text, before_year)


def renter_name_search(spark: SparkSession, base_dir: str, prefix: str = "M") -> DataFrame:
    """Customers whose last name starts with a prefix (case-sensitive), names upper-cased."""
    return plan.renter_name_search(_t(spark, base_dir).renter, prefix)


def renter_name_letter_search(spark: SparkSession, base_dir: str, prefix: str = "M",
                              letter: str = "a") -> DataFrame:
    """Customers by last-name prefix whose first name has a letter in second position."""
    return plan.renter_name_letter_search(_t(spark, base_dir).renter, prefix, letter)


def rental_key_uniqueness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rental ids seen on more than one feed row, telling exact repeats from versions."""
    return plan.rental_key_uniqueness(_t(spark, base_dir).rental)


def film_description_char_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each character occurs over all film descriptions, case-sensitive."""
    return plan.film_description_char_frequency(_t(spark, base_dir).film)


def customer_rental_duration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean time from rental to return per customer, over returned current rentals."""
    return plan.customer_rental_duration(current(_t(spark, base_dir)))


def customer_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total paid and number of payments per customer, non-paying customers included."""
    t = _t(spark, base_dir)
    return plan.customer_revenue(t.renter, unique_payments(t.payment))


def customer_top_categories(spark: SparkSession, base_dir: str, n: int = 3,
                            pad: bool = False) -> DataFrame:
    """Each customer's three most-rented film categories, as three columns."""
    t = _t(spark, base_dir)
    return plan.customer_top_categories(current(t), t.inventory, t.film,
                                        film_categories(t.film_category, t.category), n, pad)


def city_rentals_per_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per city: rentals, distinct customers and whole rentals per customer."""
    t = _t(spark, base_dir)
    return plan.city_rentals_per_customer(current(t), t.renter, t.address)


def top_customers(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ten customers who rented the most distinct films."""
    t = _t(spark, base_dir)
    return plan.top_customers(current(t), t.inventory, k)


def top_customer_payments(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Mean payment and paid-rental count of the ten customers with the most distinct films."""
    t = _t(spark, base_dir)
    # Used twice, so the feed is merged once for both.
    rentals = pinned(current(t).select("rental_id", "inventory_id", "customer_id"))
    return plan.top_customer_payments(rentals, t.inventory,
                                      unique_payments(t.payment), k)


def high_spend_customers(spark: SparkSession, base_dir: str, threshold: float = 100
                         ) -> DataFrame:
    """Customers whose rentals brought in more than a threshold (100) in payments."""
    t = _t(spark, base_dir)
    return plan.high_spend_customers(t.renter, current(t),
                                     unique_payments(t.payment), threshold)


def frequent_renters(spark: SparkSession, base_dir: str, threshold: int = 10,
                     domain: str | None = None) -> DataFrame:
    """Name and email of customers with more than ten distinct films, optionally one email domain."""
    t = _t(spark, base_dir)
    return plan.frequent_renters(current(t), t.inventory, t.renter, threshold,
                                 domain)


def customers_by_film_criteria(spark: SparkSession, base_dir: str,
                               categories: tuple[str, ...] = ("Action", "Comedy"),
                               min_cost: float = 20) -> DataFrame:
    """Customers who rented a film with replacement cost over 20 in one of the listed categories."""
    t = _t(spark, base_dir)
    return plan.customers_by_film_criteria(
        current(t), t.inventory, t.film,
        film_categories(t.film_category, t.category), t.renter, categories, min_cost)


def customers_without_category(spark: SparkSession, base_dir: str, category: str = "Horror"
                               ) -> DataFrame:
    """Customers who never rented a film of the category (Horror), non-renters included."""
    t = _t(spark, base_dir)
    return plan.customers_without_category(
        t.renter, current(t), t.inventory, t.film,
        film_categories(t.film_category, t.category), category)


def customers_of_actor(spark: SparkSession, base_dir: str, actor_id: int = 1) -> DataFrame:
    """Customers who rented any film featuring the given actor."""
    t = _t(spark, base_dir)
    return plan.customers_of_actor(t.actor, t.film_actor, current(t),
                                   t.inventory, t.renter, actor_id)


def rentals_by_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current rentals per film rating."""
    t = _t(spark, base_dir)
    return plan.rentals_by_rating(current(t), t.inventory, t.film)


def mean_rentals_per_film(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean rentals per film over the films rented at least once."""
    t = _t(spark, base_dir)
    return plan.mean_rentals_per_film(current(t), t.inventory)


def popular_films_out_of_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Films rented more often than the average film that have no copy in store now."""
    t = _t(spark, base_dir)
    # Used three times, so the feed is merged once for all.
    rentals = pinned(current(t).select("inventory_id", "return_date"))
    return plan.popular_films_out_of_stock(rentals, t.inventory, t.film)


def category_top_films(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The five most-rented films of each category, with rentals and payment revenue."""
    t = _t(spark, base_dir)
    return plan.category_top_films(current(t), t.inventory, t.film,
                                   film_categories(t.film_category, t.category),
                                   unique_payments(t.payment), n)


def trailing_top_films(spark: SparkSession, base_dir: str, as_of=None, days: int = 90,
                       k: int = 10) -> DataFrame:
    """The ten most-rented titles of the 90 days before a reference time."""
    import datetime as dt
    t = _t(spark, base_dir)
    return plan.trailing_top_films(current(t), t.inventory, t.film,
                                   as_of or dt.datetime(2025, 1, 1), days, k)


def film_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copies owned per film (zero included), flagging the lowest-stocked films."""
    t = _t(spark, base_dir)
    return plan.film_stock(t.film, t.inventory)


def unreturned_rentals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copies currently rented out and not yet returned."""
    t = _t(spark, base_dir)
    return plan.unreturned_rentals(current(t), t.inventory)


def film_vs_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rentals per rented film, flagged 'True' or 'False' for being above the film average."""
    t = _t(spark, base_dir)
    return plan.film_vs_average(current(t), t.inventory, t.film)


def busy_ratings_in_year(spark: SparkSession, base_dir: str, year: int = 2022,
                         threshold: int = 50) -> DataFrame:
    """Film ratings with more than 50 rentals starting in the given year."""
    t = _t(spark, base_dir)
    return plan.busy_ratings_in_year(current(t), t.inventory, t.film, year,
                                     threshold)


def long_duration_categories(spark: SparkSession, base_dir: str,
                             ratings: tuple[str, ...] = ("G", "PG"), threshold: float = 5
                             ) -> DataFrame:
    """Categories whose G and PG films have a mean rental duration above 5 days."""
    t = _t(spark, base_dir)
    return plan.long_duration_categories(t.film, film_categories(t.film_category, t.category),
                                         ratings, threshold)


def top_categories(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The five most-rented film categories."""
    t = _t(spark, base_dir)
    return plan.top_categories(current(t), t.inventory,
                               film_categories(t.film_category, t.category), k)


def store_lost_inventory_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replacement cost per store of copies not back in store, never-rented copies counted."""
    t = _t(spark, base_dir)
    return plan.store_lost_inventory_cost(t.film, t.inventory, current(t))


def store_list_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """List revenue per store: each rental valued at its film's rate, by the copy's store."""
    t = _t(spark, base_dir)
    return plan.store_list_revenue(current(t), t.inventory, t.film)


def store_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments summed by the paying customer's home store."""
    t = _t(spark, base_dir)
    return plan.store_payments(unique_payments(t.payment), t.renter)


def store_revenue_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """List revenue by copy store against payments by home store, per store."""
    return plan.store_revenue_gap(store_list_revenue(spark, base_dir),
                                  store_payments(spark, base_dir))


def store_duration_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean rental duration and payment total per store of the rented copy."""
    t = _t(spark, base_dir)
    return plan.store_duration_revenue(t.inventory, current(t),
                                       unique_payments(t.payment))


def store_seasonal_activity(spark: SparkSession, base_dir: str,
                            months: tuple[int, ...] = (4, 5, 6)) -> DataFrame:
    """Mean rental duration and payment total per store for payments made April to June."""
    t = _t(spark, base_dir)
    return plan.store_seasonal_activity(t.inventory, current(t),
                                        unique_payments(t.payment), months)


def store_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per store: list revenue from its copies and the mean payment of its customers."""
    t = _t(spark, base_dir)
    return plan.store_performance(t.inventory, current(t), t.film, t.renter,
                                  unique_payments(t.payment))


def payments_without_rental(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments whose rental id is null or matches no rental."""
    t = _t(spark, base_dir)
    return plan.payments_without_rental(unique_payments(t.payment), t.rental)


def current_rental_snapshot(spark: SparkSession, base_dir: str, database: str = DATABASE
                            ) -> DataFrame:
    """Merge the rental feed once into a stored table of current rentals and return that table.

    From then on the rental and report jobs read this table instead of the
    feed, until the feed's files change.
    """
    return store_snapshot(spark, base_dir, database)


def store_monthly_report(spark: SparkSession, base_dir: str, database: str = DATABASE
                         ) -> DataFrame:
    """Write the monthly report per store, overwriting an earlier run, and return it."""
    t = _t(spark, base_dir)
    report = plan.store_monthly_report(t.store, t.inventory, current(t), t.film,
                                       unique_payments(t.payment))
    table = f"{database}.store_monthly_report"
    ensure_database(spark, database)
    create_table_if_absent(spark, table, report.schema)
    write_table(report, table)
    return spark.table(table)


def rental_link_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing ids and unknown parents of every id link between the rental-business tables."""
    t = _t(spark, base_dir)
    names = {name for table, _, parent in links.LINKS for name in (table, parent)}
    return links.link_audit({name: getattr(t, name) for name in names})


def daily_rentals_backfill(spark: SparkSession, base_dir: str,
                           last_run: dt.datetime = dt.datetime(2024, 12, 1),
                           database: str = DATABASE) -> DataFrame:
    """Bring the stored daily rental counts up to date; return the days that changed since the last run.

    Without stored counts, those of the last run are stored first.
    """
    ensure_database(spark, database)
    path = table_location(spark, f"{database}.daily_rentals")
    counts = pinned(daily_rentals.counts_then_and_now(_t(spark, base_dir).rental, last_run))
    for state in ("after",) if has_state(spark, path) else ("before", "after"):
        known = counts.select("rental_day", F.col(f"rentals_{state}").alias("rentals"), F.col(f"customers_{state}").alias("customers"))
        daily_rentals.bring_up_to_date(known.where("rentals > 0"), path)
    return daily_rentals.changed_days(counts)


def payment_rental_state(spark: SparkSession, base_dir: str, database: str = DATABASE) -> DataFrame:
    """Write the history of all rental versions; return the rental's state at the time of each payment."""
    t = _t(spark, base_dir)
    ensure_database(spark, database)
    save_table(rental_history.rental_history(t.rental), f"{database}.rental_history")
    return rental_history.payment_rental_state(unique_payments(t.payment), spark.table(f"{database}.rental_history"))


def rental_payment_exceptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rentals that are unpaid, were paid by someone else or were paid before they began."""
    t = _t(spark, base_dir)
    return payment_checks.rental_payment_exceptions(current(t), unique_payments(t.payment))


def stock_peak_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most rentals of each film out at once per store, against the copies the store owns."""
    t = _t(spark, base_dir)
    return demand.stock_peak_demand(current(t), t.inventory)


def film_companions(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each film, the five others that most of its renters also rented."""
    t = _t(spark, base_dir)
    return demand.film_companions(current(t), t.inventory)


def customer_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month of first rental, the share of customers who rent again in each later month."""
    return demand.customer_retention(current(_t(spark, base_dir)))
