"""What customers take and come back for: stock at its busiest, films that go together, returning customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ranking import top_n_per_group
from tessera.session import pinned

#: A task counts about so many pairs of films, which fit its memory.
PAIRS = 2_000_000


def stock_peak_demand(current: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per store and film, the copies owned and the most rentals that were out at one moment.

    Each rental adds one when it starts and takes one away when it ends. The
    changes are summed up month by month, and months are then lined up, so
    that even a film with a large share of all rentals is dealt to many tasks.
    """
    stock = ["store_id", "film_id"]
    copies = inventory.groupBy(*stock).agg(F.count(F.lit(1)).alias("copies"))
    out = current.where("return_date is null or return_date > rental_date").select("inventory_id", F.explode(F.array(
        F.struct(F.col("rental_date").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("return_date").alias("at"), F.lit(-1).alias("change")),
    )).alias("e")).select("inventory_id", "e.*").where("at is not null")
    changes = out.join(inventory.select("inventory_id", *stock), "inventory_id").groupBy(*stock, "at").agg(F.sum("change").alias("change"))
    changes = changes.withColumn("month", F.trunc("at", "month"))
    in_month = Window.partitionBy(*stock, "month").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    months = changes.withColumn("out", F.sum("change").over(in_month)).groupBy(*stock, "month").agg(
        F.sum("change").alias("change"), F.max("out").alias("out"), F.min_by("at", F.struct(-F.col("out"), "at")).alias("at"))
    before = F.sum("change").over(Window.partitionBy(*stock).orderBy("month").rowsBetween(Window.unboundedPreceding, -1))
    peaks = months.withColumn("out", F.col("out") + F.coalesce(before, F.lit(0))).groupBy(*stock).agg(
        F.max("out").alias("peak_out"), F.min_by("at", F.struct(-F.col("out"), "at")).alias("peak_since"))
    return copies.join(peaks, stock, "left").select(
        *stock, "copies", F.coalesce("peak_out", F.lit(0)).cast("long").alias("peak_out"), "peak_since")


def customer_retention(current: DataFrame) -> DataFrame:
    """Per month of first rental, how many of its customers rented in each later month."""
    month = F.year("rental_date") * 12 + F.month("rental_date") - 1
    active = current.groupBy("customer_id").agg(F.collect_set(month).alias("months"))
    counts = (active.select(F.array_min("months").alias("first"), F.explode("months").alias("month"))
              .groupBy("first", "month").agg(F.count(F.lit(1)).alias("active_customers")))
    # every customer is active in the first month
    cohort = F.max(F.when(F.col("month") == F.col("first"), F.col("active_customers"))).over(Window.partitionBy("first"))
    year, number = F.floor(F.col("first") / 12).cast("int"), (F.col("first") % 12 + 1).cast("int")
    return counts.withColumn("cohort_customers", cohort).select(
        F.format_string("%04d-%02d", year, number).alias("cohort_month"),
        (F.col("month") - F.col("first")).cast("int").alias("months_later"), "cohort_customers", "active_customers",
        (F.col("active_customers") / F.col("cohort_customers") * 100).alias("retention_percent"))


def _shared_by_busy(busy: DataFrame, top: int, least: int) -> DataFrame:
    """film_id, companion_film_id and shared: per film its ``top`` companions among the busiest customers alone.

    Films rented by exactly the same of these customers are compared once, as
    one set. Sets list the customers with the fewest films first. Two sets
    that share ``least`` customers also share one that is not among the last
    ``least`` - 1 of either, so they meet there, at their first shared one,
    and not at the customers who rent nearly everything.
    """
    films = busy.groupBy("customer_id").agg(F.count(F.lit(1)).alias("films"))
    ordered = F.array_sort(F.collect_list(F.struct("films", "customer_id")))["customer_id"]
    sets = busy.join(films, "customer_id").groupBy("film_id").agg(ordered.alias("renters")).where(F.size("renters") >= least)
    # one more than needed, as a film is no companion of itself
    first = top_n_per_group(sets, ["renters"], [F.col("film_id")], top + 1)
    members = sets.select("renters").distinct().select("renters", F.explode(F.slice("renters", 1, F.size("renters") - (least - 1))).alias("customer_id"))
    others = members.withColumnRenamed("renters", "other_renters")
    both = F.array_intersect("renters", "other_renters")
    alike = (members.join(others, "customer_id").where((F.size(both) >= least) & (both[0] == F.col("customer_id")))
             .select("renters", "other_renters", F.size(both).cast("long").alias("shared")))
    best = alike.join(first.select(F.col("renters").alias("other_renters"), F.col("film_id").alias("companion_film_id")), "other_renters")
    best = top_n_per_group(best, ["renters"], [F.desc("shared"), F.col("companion_film_id")], top + 1)
    return sets.join(best, "renters").where("film_id <> companion_film_id").select("film_id", "companion_film_id", "shared")


def film_companions(current: DataFrame, inventory: DataFrame, top: int = 5, least: int = 3, busy_from: int = 500) -> DataFrame:
    """For each film, the other films that most of its renters also rented.

    Pairs of films are formed per customer, which is cheap for all but the few
    who rented ``busy_from`` films or more. Those are left out of the pairs;
    their part is added to each pair by comparing the two films' busy
    renters. It is at most the smaller number of these, which goes along with
    the pairs, so most pairs drop out as soon as they are counted and never
    meet the renters. A pair that only busy customers share can only be among
    a film's best if it is among the best for busy customers alone, so those
    are added as candidates. The result is the same for every ``busy_from``.
    """
    rented = pinned(current.join(inventory.select("inventory_id", "film_id"), "inventory_id").select("customer_id", "film_id").distinct())
    films = rented.groupBy("customer_id").count()
    formed = films.where(F.col("count") < busy_from).agg(F.sum(F.col("count") * (F.col("count") - 1) / 2)).first()[0] or 0
    busy_ids = films.where(F.col("count") >= busy_from).select("customer_id")
    busy, usual = rented.join(busy_ids, "customer_id", "left_semi"), rented.join(busy_ids, "customer_id", "left_anti")
    renters = busy.groupBy("film_id").agg(F.collect_set("customer_id").alias("renters"))
    usual = usual.join(renters.select("film_id", F.size("renters").alias("busy")), "film_id", "left").fillna(0, "busy")
    companions = usual.select("customer_id", F.col("film_id").alias("companion_film_id"), F.col("busy").alias("companion_busy"))
    # Few pairs come twice from one task, so they are dealt by film before they are counted.
    pairs = (usual.join(companions, "customer_id").where("film_id < companion_film_id")
             .select("film_id", "companion_film_id", F.least("busy", "companion_busy").alias("most")).repartition(1 + int(formed // PAIRS), "film_id")
             .groupBy("film_id", "companion_film_id", "most").agg(F.count(F.lit(1)).alias("shared"))
             .where(F.col("shared") + F.col("most") >= least).drop("most"))
    others = renters.select(F.col("film_id").alias("companion_film_id"), F.col("renters").alias("other_renters"))
    both = F.coalesce(F.size(F.array_intersect("renters", "other_renters")), F.lit(0))
    pairs = (pairs.join(renters, "film_id", "left").join(others, "companion_film_id", "left")
             .withColumn("shared", F.col("shared") + F.when(F.col("renters").isNull() | F.col("other_renters").isNull(), 0).otherwise(both))
             .where(F.col("shared") >= least))
    ways = F.explode(F.array(F.struct("film_id", "companion_film_id"), F.struct(
        F.col("companion_film_id").alias("film_id"), F.col("film_id").alias("companion_film_id"))))
    counted = pairs.select(ways.alias("way"), "shared").select("way.*", "shared").unionByName(_shared_by_busy(busy, top, least))
    counted = counted.groupBy("film_id", "companion_film_id").agg(F.max("shared").alias("shared_customers"))
    order = Window.partitionBy("film_id").orderBy(F.desc("shared_customers"), "companion_film_id")
    return (counted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("film_id", "rank", "companion_film_id", "shared_customers"))
