"""Property-sale analytics: price statistics, distances, bins, modes and correlation.

"Sales" are the house rows with repeats kept once (one row per id and date); a house sold twice
(same id, other date) is two sales.  Anchors (the cheapest or dearest sale)
are one-row global aggregates attached by broadcast, so distances are one
projection over the table instead of a lookup per row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.dates import month_label, parse_compact_day
from tessera.functions.geo import great_circle_km
from tessera.operators.dedup import first_by_key, one_per_key
from tessera.operators.joins import attach_row
from tessera.operators.profile import impute_mode, missing_counts, null_where, profile_table
from tessera.operators.proximity import sums_within
from tessera.operators.ranking import argmax_per_group, ordered_position, split_halves
from tessera.operators.reshape import unpivot
from tessera.operators.stats import (approx_quantiles, correlation_matrix, correlation_with,
                                     exact_median, modes, smallest_mode, threshold_shares,
                                     value_counts, with_share)
from tessera.operators.udf import apply_groups, apply_rows
from tessera.session import pinned

NUMERIC_COLUMNS = ["price", "bedrooms", "bathrooms", "sqft_living", "sqft_lot", "floors",
                   "waterfront", "view", "condition", "grade", "sqft_above", "sqft_basement",
                   "yr_built", "yr_renovated", "zipcode", "lat", "long", "sqft_living15",
                   "sqft_lot15"]
# Distance band edges in km: band 1 below 20, 2 below 40, 3 below 60, 4 from 60 on.
BAND_EDGES_KM = [20.0, 40.0, 60.0]
QUANTILES = [0.1, 0.2, 0.25, 0.3, 0.4, 0.5, 0.6, 0.7, 0.75, 0.8, 0.9]


def sales(houses: DataFrame) -> DataFrame:
    """House sales: one row per (id, date).

    House rows equal in id and sale date are exact copies, so this is the
    table with repeats once.  Deduplicating on the two keys (rather than on
    every column) lets a query that uses a few columns read only those.
    """
    return one_per_key(houses, ["id", "date"])


def anchor(sales_df: DataFrame, dearest: bool) -> DataFrame:
    """One row ``(_a_lat, _a_long)``: the cheapest or dearest sale with both coordinates.

    Ties go to the smallest id, then the earliest date.
    """
    sign = -1 if dearest else 1
    located = sales_df.where(F.col("lat").isNotNull() & F.col("long").isNotNull())
    best = located.agg(F.min(F.struct((F.col("price") * sign).alias("p"), "id", "date",
                                      "lat", "long")).alias("_a"))
    return best.select(F.col("_a.lat").alias("_a_lat"), F.col("_a.long").alias("_a_long"))


def with_anchor_distance(sales_df: DataFrame, dearest: bool, name: str = "distance_km"
                         ) -> DataFrame:
    """Add the distance in km from the cheapest or dearest located sale."""
    joined = attach_row(sales_df, anchor(sales_df, dearest))
    return joined.withColumn(name, great_circle_km(F.col("_a_lat"), F.col("_a_long"),
                                                   F.col("lat"), F.col("long"))
                             ).drop("_a_lat", "_a_long")


def distance_band(distance, edges: Sequence[float] = BAND_EDGES_KM):
    """1-based left-closed bin of ``distance``; NULL stays NULL."""
    expr = F.when(distance.isNull(), F.lit(None).cast("int"))
    for i, edge in enumerate(edges):
        expr = expr.when(distance < edge, F.lit(i + 1))
    return expr.otherwise(F.lit(len(edges) + 1))


def houses_ingest(houses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed sales and quarantined rows.

    A row is invalid when its date text does not parse as 'yyyyMMddT000000'
    or its price is NULL or not above 0; quarantined rows carry ``reason``.
    Valid rows have ``sale_date`` in place of the text and exact repeats once.
    """
    return _typed_and_quarantined(houses, houses.columns, F.lit(None).cast("string"))


def houses_csv_ingest(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed sales and quarantined records of a CSV export.

    ``records`` has the house columns plus ``record`` and ``reason``, as
    :func:`tessera.sources.csv_export.read_csv_export` gives them.  A record that fits its header
    still has to pass the rules of :func:`houses_ingest`; the quarantine keeps
    the text and the reason.
    """
    columns = [c for c in records.columns if c not in ("record", "reason")]
    typed, quarantine = _typed_and_quarantined(records, columns, F.col("reason"))
    return typed, quarantine.select("record", "reason")


def _typed_and_quarantined(rows: DataFrame, columns: Sequence[str], known_fault: Column
                           ) -> tuple[DataFrame, DataFrame]:
    day = parse_compact_day(F.col("date"))
    reason = (F.when(known_fault.isNotNull(), known_fault)
              .when(day.isNull(), "unparsable date")
              .when(F.col("price").isNull(), "missing price")
              .when(F.col("price") <= 0, "price not above 0"))
    tagged = rows.withColumn("sale_date", day).withColumn("reason", reason)
    cols = ["id", "sale_date"] + [c for c in columns if c not in ("id", "date")]
    typed = tagged.where(F.col("reason").isNull()).select(*cols).distinct()
    return typed, tagged.where(F.col("reason").isNotNull()).drop("sale_date")


def price_by_distance_band(sales_df: DataFrame) -> DataFrame:
    """Mean price and sales per distance band from the cheapest sale."""
    d = with_anchor_distance(sales_df, dearest=False)
    return d.groupBy(distance_band(F.col("distance_km")).alias("band")).agg(
        F.avg("price").alias("mean_price"), F.count(F.lit(1)).alias("sales"))


def price_distribution(sales_df: DataFrame, threshold: float = 1_000_000) -> DataFrame:
    """Min, max, mean, exact median and counts below and from ``threshold``."""
    summary = sales_df.agg(
        F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        F.avg("price").alias("mean_price"),
        F.count_if(F.col("price") < threshold).alias("below_threshold"),
        F.count_if(F.col("price") >= threshold).alias("from_threshold"),
        F.count(F.lit(1)).alias("sales"))
    med = exact_median(sales_df, "price", median_name="median_price")
    return summary.crossJoin(med).select("min_price", "max_price", "mean_price", "median_price",
                                         "below_threshold", "from_threshold", "sales")


def price_medians(sales_df: DataFrame) -> DataFrame:
    """The averaged median and the upper middle element of price."""
    return exact_median(sales_df, "price", median_name="median_price",
                        upper_name="upper_median_price")


def yearly_record_houses(sales_df: DataFrame, first_year: int = 2000, last_year: int = 2015,
                         measures: Sequence[str] = ("price", "bedrooms", "bathrooms", "floors")
                         ) -> DataFrame:
    """Per build year in range and measure: the sale with the largest value.

    Ties go to the smallest id, then the earliest date.  All measures are
    one melted, partially aggregated pass.
    """
    in_range = sales_df.where(F.col("yr_built").between(first_year, last_year))
    melted = unpivot(in_range, ["yr_built", "id", "date"], list(measures), "measure", "value",
                     value_type="double")
    best = argmax_per_group(melted, ["yr_built", "measure"], "value", ["id", "date"], ["id"])
    return best.select("yr_built", "measure", "id", "value")


def grade_profile(sales_df: DataFrame) -> DataFrame:
    """Per grade: sales, mean price and areas, exact medians of rooms and floors."""
    means = sales_df.groupBy("grade").agg(
        F.count(F.lit(1)).alias("sales"), F.avg("price").alias("mean_price"),
        F.avg("sqft_living").alias("mean_sqft_living"), F.avg("sqft_lot").alias("mean_sqft_lot"))
    melted = unpivot(sales_df, ["grade"], ["bedrooms", "bathrooms", "floors"], "measure", "v",
                     value_type="double")
    med = exact_median(melted, "v", ["grade", "measure"])
    wide = med.groupBy("grade").agg(*[
        F.max(F.when(F.col("measure") == m, F.col("median"))).alias(f"median_{m}")
        for m in ["bedrooms", "bathrooms", "floors"]])
    return means.join(wide, "grade", "left").select(
        "grade", "sales", "mean_price", "mean_sqft_living", "mean_sqft_lot",
        "median_bedrooms", "median_bathrooms", "median_floors")


def distance_profile(sales_df: DataFrame,
                     groupings: Sequence[str] = ("price", "yr_built", "yr_renovated")
                     ) -> DataFrame:
    """Mean distance from the dearest sale and mean grade, per value of each grouping."""
    d = with_anchor_distance(sales_df, dearest=True)
    melted = unpivot(d, ["distance_km", "grade"], list(groupings), "group_column", "group_value",
                     value_type="double")
    return (melted.where(F.col("group_value").isNotNull())
            .groupBy("group_column", "group_value")
            .agg(F.avg("distance_km").alias("mean_distance"), F.avg("grade").alias("mean_grade"),
                 F.count(F.lit(1)).alias("sales")))


def cluster_vs_overall(sales_df: DataFrame, radius_km: float = 10.0) -> DataFrame:
    """Mean price, smallest modal grade and median build year near the dearest sale vs all."""
    d = with_anchor_distance(sales_df, dearest=True)
    scoped = d.withColumn("scope", F.explode(
        F.when(F.col("distance_km") < radius_km, F.array(F.lit("cluster"), F.lit("overall")))
        .otherwise(F.array(F.lit("overall")))))
    # Three statistics share one pass over the table.
    scoped = pinned(scoped.select("scope", "price", "grade", "yr_built"))
    base = scoped.groupBy("scope").agg(F.avg("price").alias("mean_price"),
                                       F.count(F.lit(1)).alias("sales"))
    grade = smallest_mode(scoped, "grade", ["scope"], name="modal_grade")
    med = exact_median(scoped, "yr_built", ["scope"], median_name="median_yr_built")
    return (base.join(grade, "scope", "left").join(med, "scope", "left")
            .select("scope", "mean_price", "modal_grade", "median_yr_built", "sales"))


def price_by_distance_half(sales_df: DataFrame) -> DataFrame:
    """Mean price and sales of the farther and nearer half from the cheapest sale."""
    # Only these columns go into the pinned ordering step.
    d = (with_anchor_distance(sales_df, dearest=False).where(F.col("distance_km").isNotNull())
         .select("id", "date", "price", "distance_km"))
    halves = split_halves(d, [F.desc("distance_km"), F.asc("id"), F.asc("date")],
                          "farther", "nearer")
    return halves.groupBy("half").agg(F.avg("price").alias("mean_price"),
                                      F.count(F.lit(1)).alias("sales"))


def bathroom_mix(sales_df: DataFrame) -> DataFrame:
    """Share of each bathroom count within each bedroom count, in percent."""
    counts = value_counts(sales_df, ["bedrooms", "bathrooms"], "sales")
    return with_share(counts, "sales", "share_pct", within=["bedrooms"])


def houses_above_average_price(sales_df: DataFrame) -> DataFrame:
    """Sales priced above the mean price of all sales."""
    mean = sales_df.agg(F.avg("price").alias("_mean"))
    return attach_row(sales_df, mean).where(F.col("price") > F.col("_mean")).select(
        "id", "date", "price")


def houses_at_extreme_price(sales_df: DataFrame) -> DataFrame:
    """All sales at the highest ('max') and the lowest ('min') price."""
    ext = sales_df.agg(F.max("price").alias("_max"), F.min("price").alias("_min"))
    tagged = attach_row(sales_df, ext).where(
        (F.col("price") == F.col("_max")) | (F.col("price") == F.col("_min")))
    labels = F.filter(F.array(F.when(F.col("price") == F.col("_max"), F.lit("max")),
                              F.when(F.col("price") == F.col("_min"), F.lit("min"))),
                      lambda x: x.isNotNull())
    return tagged.select(F.explode(labels).alias("extreme"), "id", "date", "price")


def bedroom_threshold_shares(sales_df: DataFrame, value: int = 3) -> DataFrame:
    """Percent of sales below and above a bedroom count."""
    return threshold_shares(sales_df, "bedrooms", value, count_name="sales")


def zipcode_value_shares(sales_df: DataFrame) -> DataFrame:
    """Sales and percent share per zipcode."""
    counts = value_counts(sales_df, ["zipcode"], "sales", drop_nulls=False)
    return with_share(counts, "sales", "share_pct").orderBy(F.desc("sales"), F.asc("zipcode"))


def houses_ordered_index(sales_df: DataFrame) -> DataFrame:
    """Gap-free position of every sale by price, then id, then date."""
    return ordered_position(sales_df.select("id", "date", "price"), ["price", "id", "date"])


def monthly_house_sales(sales_df: DataFrame) -> DataFrame:
    """Sales, mean and exact median price per 'yyyy-MM' sale month."""
    dated = sales_df.withColumn("month", month_label(parse_compact_day(F.col("date")))) \
        .where(F.col("month").isNotNull())
    base = dated.groupBy("month").agg(F.count(F.lit(1)).alias("sales"),
                                      F.avg("price").alias("mean_price"))
    med = exact_median(dated, "price", ["month"], median_name="median_price")
    return base.join(med, "month", "left").select("month", "sales", "mean_price", "median_price")


def price_quantiles_approx(sales_df: DataFrame, quantiles: Sequence[float] = QUANTILES,
                           accuracy: int = 10_000) -> DataFrame:
    """Approximate price quantiles with rank error at most n / accuracy."""
    return approx_quantiles(sales_df, "price", quantiles, "price_estimate", accuracy)


def houses_drop_missing(sales_df: DataFrame) -> DataFrame:
    """Sales before and after dropping rows with missing values."""
    out = missing_counts(sales_df, "with_bathrooms", ["bathrooms"])
    return out.select(F.col("rows").alias("sales"), F.col("complete_rows").alias("complete_sales"),
                      "with_bathrooms")


def houses_profile(houses: DataFrame) -> DataFrame:
    """Row count, and type and non-null count of every column."""
    return profile_table(houses)


def houses_missing_repair(sales_df: DataFrame) -> DataFrame:
    """Bedrooms and bathrooms with NULLs filled by the column's smallest mode."""
    filled = impute_mode(sales_df.select("id", "date", "price", "bedrooms", "bathrooms",
                                         "sqft_living", "sqft_lot"), ["bedrooms", "bathrooms"])
    return filled.select("id", "date", "price", "bedrooms", "bathrooms", "sqft_living",
                         "sqft_lot")


def house_correlation_matrix(sales_df: DataFrame) -> DataFrame:
    """Pearson matrix over the numeric house columns."""
    return correlation_matrix(sales_df, NUMERIC_COLUMNS)


def price_correlation_with_target(sales_df: DataFrame, target: str = "price") -> DataFrame:
    """Pearson r of price with each other numeric column."""
    return correlation_with(sales_df, target, NUMERIC_COLUMNS)


def geographic_extent(sales_df: DataFrame, at_latitude: float = 47.0) -> DataFrame:
    """Coordinate ranges; north-south and east-west spans in km."""
    located = sales_df.where(F.col("lat").isNotNull() & F.col("long").isNotNull())
    ext = located.agg(F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat"),
                      F.min("long").alias("min_long"), F.max("long").alias("max_long"))
    lat = F.lit(at_latitude)
    return ext.select("min_lat", "max_lat", "min_long", "max_long",
                      great_circle_km(F.col("min_lat"), F.col("min_long"), F.col("max_lat"),
                                      F.col("min_long")).alias("ns_km"),
                      great_circle_km(lat, F.col("min_long"), lat, F.col("max_long"))
                      .alias("ew_km"))


def houses_within_radius(sales_df: DataFrame, radius_km: float = 10.0) -> DataFrame:
    """Sales strictly within ``radius_km`` of the dearest sale."""
    d = with_anchor_distance(sales_df, dearest=True)
    return d.where(F.col("distance_km") < radius_km).select("id", "date", "price",
                                                           "distance_km")


def house_lookup_by_id(houses: DataFrame) -> DataFrame:
    """Per id, the earliest sale's date, price and coordinates."""
    return first_by_key(houses, "id", ["date"], ["date", "price", "lat", "long"])


def distance_between_ids(houses: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Distance between the houses of each ``(id_a, id_b)`` pair; NULL for an unknown id.

    Without ``pairs``, each distinct id is paired with the next greater one
    (the greatest gets NULL), numbered by a distributed global position.
    """
    if pairs is None:
        ids = houses.select("id").where(F.col("id").isNotNull()).distinct()
        pos = ordered_position(ids, ["id"], "_p")
        nxt = pos.select(F.col("id").alias("id_b"), (F.col("_p") - 1).alias("_p"))
        pairs = pos.join(nxt, "_p", "left").select(F.col("id").alias("id_a"), "id_b")
    rows = house_lookup_by_id(houses)
    a = rows.select(F.col("id").alias("id_a"), F.col("lat").alias("lat_a"),
                    F.col("long").alias("long_a"))
    b = rows.select(F.col("id").alias("id_b"), F.col("lat").alias("lat_b"),
                    F.col("long").alias("long_b"))
    out = pairs.join(a, "id_a", "left").join(b, "id_b", "left")
    return out.select("id_a", "id_b", great_circle_km(F.col("lat_a"), F.col("long_a"),
                                                      F.col("lat_b"), F.col("long_b"))
                      .alias("distance_km"))


def price_modes(sales_df: DataFrame,
                cols: Sequence[str] = ("price", "bedrooms", "bathrooms", "floors", "grade")
                ) -> DataFrame:
    """Tied modes of price, bedrooms, bathrooms, floors and grade."""
    return modes(sales_df, list(cols))


def grade_group_modes(sales_df: DataFrame,
                      cols: Sequence[str] = ("bedrooms", "bathrooms", "floors")) -> DataFrame:
    """Tied modes of bedrooms, bathrooms and floors per grade."""
    return modes(sales_df, list(cols), ["grade"])


def price_per_sqft(price: pd.Series, sqft: pd.Series) -> pd.Series:
    """Example user row function: price per square foot of living area."""
    return price / sqft.where(sqft > 0)


def apply_rows_user_function(sales_df: DataFrame,
                             fn: Callable[..., pd.Series] = price_per_sqft,
                             inputs: Sequence[str] = ("price", "sqft_living"),
                             output: str = "derived") -> DataFrame:
    """Derive ``output`` from ``inputs`` with a user pandas function."""
    out = apply_rows(sales_df, fn, list(inputs), output, T.DoubleType())
    return out.select("id", "date", *inputs, output)


ZIP_PARTIAL_SCHEMA = "zipcode bigint, n bigint, s double, ss double"
ZIP_SUMMARY_SCHEMA = "zipcode bigint, sales bigint, mean_price double, std_price double"


def zip_price_partial(pdf: pd.DataFrame) -> pd.DataFrame:
    """Example user group function: count, sum and sum of squares of price."""
    p = pdf["price"].astype(float)
    return pd.DataFrame({"zipcode": [pdf["zipcode"].iloc[0]], "n": [len(p)], "s": [p.sum()],
                         "ss": [(p * p).sum()]})


def zip_price_combine(pdf: pd.DataFrame) -> pd.DataFrame:
    """Merge partial sums into count, mean and sample standard deviation."""
    n, s, ss = pdf["n"].sum(), pdf["s"].sum(), pdf["ss"].sum()
    mean = s / n
    var = (ss - n * mean * mean) / (n - 1) if n > 1 else float("nan")
    return pd.DataFrame({"zipcode": [pdf["zipcode"].iloc[0]], "sales": [n], "mean_price": [mean],
                         "std_price": [max(var, 0.0) ** 0.5 if n > 1 else None]})


def apply_groups_user_function(sales_df: DataFrame, chunk_rows: int = 10_000) -> DataFrame:
    """Per-zipcode price summary through user group functions, merged from bounded chunks."""
    return apply_groups(sales_df.select("zipcode", "price", "id", "date"), ["zipcode"],
                        zip_price_partial, ZIP_PARTIAL_SCHEMA, combine=zip_price_combine,
                        combine_schema=ZIP_SUMMARY_SCHEMA, chunk_rows=chunk_rows)


def price_beyond_distance(sales_df: DataFrame, km: float = 34) -> DataFrame:
    """Mean price and sales strictly farther than ``km`` from the cheapest sale, and within."""
    far = with_anchor_distance(sales_df, dearest=False)
    return far.groupBy((F.col("distance_km") > km).cast("int").alias(f"over_{km:g}_km")).agg(
        F.avg("price").alias("mean_price"), F.count(F.lit(1)).alias("sales"))


def houses_blank_and_refill(sales_df: DataFrame, most_bedrooms: int = 4, most_bathrooms: float = 2
                            ) -> DataFrame:
    """Blank room counts above a limit, then fill all gaps with the smallest mode of the rest."""
    kept = sales_df.select("id", "date", "price", "bedrooms", "bathrooms", "sqft_living", "sqft_lot")
    blanked = null_where(kept, "bedrooms", F.col("bedrooms") > most_bedrooms)
    blanked = null_where(blanked, "bathrooms", F.col("bathrooms") > most_bathrooms)
    return impute_mode(blanked, ["bedrooms", "bathrooms"])


def nearby_sale_prices(sales_df: DataFrame, radius_km: float = 1.0) -> DataFrame:
    """Each sale's price against the mean price of all other sales strictly within the radius.

    Sales are summed per coordinate first, so an address with many sales meets
    its surroundings once.  Sales without a coordinate have no neighbours.
    There may be as many places as sales, so none of them is broadcast.
    """
    kept = sales_df.select("id", "date", "price", "lat", "long")
    located = kept.where("lat is not null and long is not null and not isnan(lat) and not isnan(long)")
    places = located.groupBy("lat", "long").agg(F.count(F.lit(1)).alias("_n"), F.sum("price").alias("_sum"))
    near = sums_within(places, radius_km, ["_n", "_sum"])
    others = F.coalesce(F.col("_n").cast("long") - 1, F.lit(0))
    mean = F.when(others > 0, (F.col("_sum") - F.col("price")) / others)
    return kept.join(near.hint("merge"), ["lat", "long"], "left").select(
        "id", "date", "price", others.alias("neighbours"), mean.alias("mean_price_near"),
        (F.col("price") / mean).alias("price_ratio"))


PRICE_QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]


def monthly_price_sketches(sales_df: DataFrame, k: int = 800) -> DataFrame:
    """One mergeable price summary (a KLL sketch of a few kB) and the sales count per sale month.

    With ``k`` = 800 a quantile is off by less than half a percent of the sales in rank, nearly always.
    """
    month = month_label(parse_compact_day(F.col("date")))
    return sales_df.select(month.alias("month"), "price").where(F.col("month").isNotNull()).groupBy("month").agg(
        F.count(F.lit(1)).alias("sales"), F.kll_sketch_agg_double("price", F.lit(k)).alias("sketch"))


def price_quantiles_by_period(sketches: DataFrame, quantiles: Sequence[float] = PRICE_QUANTILES) -> DataFrame:
    """Price quantiles of every month, every year and the whole time, from the stored summaries alone."""
    periods = F.array(F.col("month"), F.substring("month", 1, 4), F.lit("all"))
    merged = sketches.withColumn("period", F.explode(periods)).groupBy("period").agg(
        F.sum("sales").alias("sales"), F.kll_merge_agg_double("sketch").alias("sketch"))
    answers = F.array(*[F.struct(F.lit(float(q)).alias("quantile"),
                                 F.kll_sketch_get_quantile_double("sketch", F.lit(float(q))).alias("price_estimate"))
                        for q in quantiles])
    return merged.select("period", "sales", F.inline(answers)).select("period", "quantile", "sales", "price_estimate")
