"""Property-sale analytics jobs over the ``houses`` export in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import churn as churn_plan
from tessera.plans import house_estimates
from tessera.plans import houses as plan
from tessera.sources.readers import read_table
from tessera.sources.sinks import ensure_database, save_table

DATABASE = "property"


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "houses")


def _sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan.sales(_raw(spark, base_dir))


def houses_ingest(spark: SparkSession, base_dir: str, database: str = DATABASE) -> DataFrame:
    """Write the typed sales table and the quarantine table; return the sales table."""
    typed, quarantine = plan.houses_ingest(_raw(spark, base_dir))
    ensure_database(spark, database)
    save_table(typed, f"{database}.house_sales")
    save_table(quarantine, f"{database}.house_sales_quarantine")
    return spark.table(f"{database}.house_sales")


def price_by_distance_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean price and sales per distance band from the cheapest sale (cuts at 20, 40, 60 km)."""
    return plan.price_by_distance_band(_sales(spark, base_dir))


def price_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price minimum, maximum, mean, median and counts below and from 1,000,000."""
    return plan.price_distribution(_sales(spark, base_dir))


def price_medians(spark: SparkSession, base_dir: str) -> DataFrame:
    """The averaged median price and the upper-middle price."""
    return plan.price_medians(_sales(spark, base_dir))


def yearly_record_houses(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each build year 2000-2015, the sale with the most price, bedrooms, bathrooms, floors."""
    return plan.yearly_record_houses(_sales(spark, base_dir))


def grade_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per grade: mean price and areas, median bedrooms, bathrooms and floors."""
    return plan.grade_profile(_sales(spark, base_dir))


def distance_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean distance from the dearest sale by price, by build year and by renovation year."""
    return plan.distance_profile(_sales(spark, base_dir))


def cluster_vs_overall(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales within 10 km of the dearest sale against all sales: mean price, modal grade, median year."""
    return plan.cluster_vs_overall(_sales(spark, base_dir))


def price_by_distance_half(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean price and sales of the farther and nearer half by distance from the cheapest sale."""
    return plan.price_by_distance_half(_sales(spark, base_dir))


def bathroom_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each bathroom count within each bedroom count, in percent."""
    return plan.bathroom_mix(_sales(spark, base_dir))


def houses_above_average_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales priced above the mean price of all sales."""
    return plan.houses_above_average_price(_sales(spark, base_dir))


def houses_at_extreme_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """All sales at the highest and at the lowest price."""
    return plan.houses_at_extreme_price(_sales(spark, base_dir))


def bedroom_threshold_shares(spark: SparkSession, base_dir: str, value: int = 3) -> DataFrame:
    """Percent of sales with fewer and with more bedrooms than a count (3)."""
    return plan.bedroom_threshold_shares(_sales(spark, base_dir), value)


def zipcode_value_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales and percentage share per zipcode."""
    return plan.zipcode_value_shares(_sales(spark, base_dir))


def houses_ordered_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gap-free position of every sale in ascending price order."""
    return plan.houses_ordered_index(_sales(spark, base_dir))


def monthly_house_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales, mean and median price per sale month."""
    return plan.monthly_house_sales(_sales(spark, base_dir))


def price_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate price deciles and quartiles from one sketch pass."""
    return plan.price_quantiles_approx(_sales(spark, base_dir))


def houses_drop_missing(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many sales remain after dropping rows with any missing value, or missing bathrooms."""
    return plan.houses_drop_missing(_sales(spark, base_dir))


def houses_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile of the raw house table: row count, type and non-null count per column."""
    return plan.houses_profile(_raw(spark, base_dir))


def houses_missing_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales with missing bedrooms and bathrooms filled by each column's smallest mode."""
    return plan.houses_missing_repair(_sales(spark, base_dir))


def house_correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlation of every pair of numeric house columns."""
    return plan.house_correlation_matrix(_sales(spark, base_dir))


def price_correlation_with_target(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation of price with each other numeric house column."""
    return plan.price_correlation_with_target(_sales(spark, base_dir))


def geographic_extent(spark: SparkSession, base_dir: str) -> DataFrame:
    """North-south and east-west span of all sales, east-west measured at latitude 47.0."""
    return plan.geographic_extent(_sales(spark, base_dir))


def houses_within_radius(spark: SparkSession, base_dir: str, radius_km: float = 10.0
                         ) -> DataFrame:
    """Sales strictly within 10 km of the dearest sale, with their distance."""
    return plan.houses_within_radius(_sales(spark, base_dir), radius_km)


def distance_between_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distance between the houses of each id pair; null when an id is unknown."""
    return plan.distance_between_ids(_raw(spark, base_dir))


def house_lookup_by_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price and coordinates of one row for every house id."""
    return plan.house_lookup_by_id(_raw(spark, base_dir))


def price_modes(spark: SparkSession, base_dir: str) -> DataFrame:
    """All tied most frequent values of price, bedrooms, bathrooms, floors and grade."""
    return plan.price_modes(_sales(spark, base_dir))


def grade_group_modes(spark: SparkSession, base_dir: str) -> DataFrame:
    """All tied modes of bedrooms, bathrooms and floors within each grade."""
    return plan.grade_group_modes(_sales(spark, base_dir))


def apply_rows_user_function(spark: SparkSession, base_dir: str, table: str = "houses"
                             ) -> DataFrame:
    """Rows with a column derived by a user pandas function.

    ``table="houses"``: price per square foot of each sale;
    ``table="subscribers"``: repaired total charge per tenure month of each account.
    """
    if table == "subscribers":
        return churn_plan.apply_rows_to_accounts(churn_plan.typed_accounts(
            read_table(spark, base_dir, "subscribers")))
    return plan.apply_rows_user_function(_sales(spark, base_dir))


def apply_groups_user_function(spark: SparkSession, base_dir: str, table: str = "houses"
                               ) -> DataFrame:
    """Per-group summaries computed by user group functions, hot groups split.

    ``table="houses"``: price count, mean and deviation per zipcode;
    ``table="subscribers"``: monthly charge count, mean and deviation per contract.
    """
    if table == "subscribers":
        return churn_plan.apply_groups_to_accounts(churn_plan.accounts(
            read_table(spark, base_dir, "subscribers")))
    return plan.apply_groups_user_function(_sales(spark, base_dir))


def price_beyond_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean price and sales more than 34 km from the cheapest house, against those within."""
    return plan.price_beyond_distance(_sales(spark, base_dir))


def houses_blank_and_refill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales with implausible room counts blanked and every gap filled with the usual value."""
    return plan.houses_blank_and_refill(_sales(spark, base_dir))


def nearby_sale_prices(spark: SparkSession, base_dir: str, radius_km: float = 1.0) -> DataFrame:
    """The price of each sale against the mean price of all sales within 1 km of it."""
    return plan.nearby_sale_prices(_sales(spark, base_dir), radius_km)


def monthly_price_quantiles(spark: SparkSession, base_dir: str, database: str = DATABASE
                            ) -> DataFrame:
    """Store a small price summary per sale month; answer months, years and the whole time from them."""
    ensure_database(spark, database)
    save_table(plan.monthly_price_sketches(_sales(spark, base_dir)), f"{database}.monthly_price_sketches")
    return plan.price_quantiles_by_period(spark.table(f"{database}.monthly_price_sketches"))


def house_price_estimates(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each sale should have brought by the house's features, from models fitted without the house."""
    return house_estimates.house_price_estimates(_sales(spark, base_dir))
