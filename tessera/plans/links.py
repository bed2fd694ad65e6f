"""Audit of the id links between the rental-business tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.readers import inline_table

# (table, id column, parent table); the parent's column has the same name.
LINKS = [
    ("film_category", "film_id", "film"), ("film_category", "category_id", "category"),
    ("film_actor", "film_id", "film"), ("film_actor", "actor_id", "actor"),
    ("inventory", "film_id", "film"), ("inventory", "store_id", "store"),
    ("renter", "store_id", "store"), ("renter", "address_id", "address"),
    ("rental", "inventory_id", "inventory"), ("rental", "customer_id", "renter"),
    ("payment", "customer_id", "renter"), ("payment", "rental_id", "rental"),
]


def link_audit(tables: Mapping[str, DataFrame], links: Sequence[tuple[str, str, str]] = LINKS
               ) -> DataFrame:
    """Rows, missing ids and unknown parents of every link, links without faults included.

    Every table is read once: a row gives one entry for each of its links and
    one for each id under which others may name it.  Entries are counted per
    parent, id and link before they meet, so a hot id is a few rows, and an id
    is an orphan when no parent row is among its entries.  This takes the
    place of one anti join per link.
    """
    entries: dict[str, list] = {}
    for number, (table, column, parent) in enumerate(links):
        entries.setdefault(table, []).append((parent, column, number))
    for parent, column in dict.fromkeys((parent, column) for _, column, parent in links):
        entries.setdefault(parent, []).append((parent, column, None))
    seen = [
        tables[table].select(F.inline(F.array(*[
            F.struct(F.lit(parent).alias("parent"), F.col(column).alias("id"),
                     F.lit(number).cast("int").alias("link"))
            for parent, column, number in found])))
        for table, found in entries.items()]
    counted = reduce(DataFrame.unionByName, seen).groupBy("parent", "id", "link").agg(
        F.count(F.lit(1)).alias("n"))
    # At most one entry per link and id is left to collect.
    by_id = counted.groupBy("parent", "id").agg(
        F.bool_or(F.col("link").isNull()).alias("known"),
        F.collect_list(F.when(F.col("link").isNotNull(), F.struct("link", "n"))).alias("uses"))
    missing = F.col("id").isNull()
    orphan = ~missing & ~F.col("known")
    faults = by_id.select("id", "known", F.inline("uses")).groupBy("link").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(missing, F.col("n"))).alias("null_rows"),
        F.sum(F.when(orphan, F.col("n"))).alias("orphan_rows"), F.count_if(orphan).alias("orphan_ids"))
    spark = counted.sparkSession
    names = inline_table(spark, {"link": list(range(len(links))), "table_name": [t for t, _, _ in links],
                                 "column_name": [c for _, c, _ in links],
                                 "parent_table": [p for _, _, p in links]},
                         "link int, table_name string, column_name string, parent_table string")
    return names.join(faults, "link", "left").select(
        "table_name", "column_name", "parent_table",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
          for c in ("row_count", "null_rows", "orphan_rows", "orphan_ids")])
