"""Jobs for the market analyses, geography lookups and data checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.jobs.marts import enriched, staged, stored_marts
from terrace.operators import cleaning, geography
from terrace.plans import analysis as AN
from terrace.plans import marts
from terrace.plans import quality as Q
from terrace.sources.tables import read_table


def _geo(spark: SparkSession, data_dir: str) -> DataFrame:
    return geography.enrich_geography(enriched(spark, data_dir), read_table(spark, data_dir, "postcode_directory"))


def enrich_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched sales with region, authority and coordinates from the postcode directory."""
    return _geo(spark, data_dir)


def open_market_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard open-market sales only."""
    return cleaning.open_market_only(enriched(spark, data_dir)).select(
        "transaction_id", "sale_date", "sale_year", "sale_month", "sale_price_gbp", "property_type",
        "build_status", "tenure", "ppd_category", "postcode", "street", "town_city", "district", "county",
        "is_london", "is_new_build", "is_leasehold", "price_band",
    )


def approx_district_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return AN.approx_district_medians(enriched(spark, data_dir))


def approx_price_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    return AN.approx_price_deciles(enriched(spark, data_dir))


def approx_distinct_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    return AN.approx_distinct_streets(enriched(spark, data_dir))


def newbuild_premium_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return AN.newbuild_premium_district(enriched(spark, data_dir)).select(
        "district", "sale_year", "property_type", "new_build_count", "established_count",
        "new_build_avg_price_gbp", "established_avg_price_gbp", "avg_premium_pct",
    )


def london_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    return AN.london_vs_rest(enriched(spark, data_dir))


def area_growth_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return AN.area_growth(enriched(spark, data_dir), "district")


def area_growth_county(spark: SparkSession, data_dir: str) -> DataFrame:
    return AN.area_growth(enriched(spark, data_dir), "county")


def high_return_districts(spark: SparkSession, data_dir: str, k: int = 10, min_sales: int = 20) -> DataFrame:
    return AN.high_return_districts(enriched(spark, data_dir), k, min_sales)


def event_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event and county: sales and mean price during the event against the period before."""
    geo = _geo(spark, data_dir)
    # The open end of an ongoing event is the day after the latest sale.
    last_sale = geo.agg(F.max("sale_date")).scalar()
    events = read_table(spark, data_dir, "market_events")
    return AN.event_impact(geo, events, last_sale).select(
        "event", "county", "days", "sales_during", "sales_before", "avg_price_during",
        "avg_price_before", "volume_change_pct", "price_change_pct",
    )


def flats_vs_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    return AN.flats_vs_houses(enriched(spark, data_dir))


def district_yearly_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return AN.district_yearly_price_stats(enriched(spark, data_dir))


def price_band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return AN.price_band_distribution(enriched(spark, data_dir))


def property_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return AN.property_type_mix(enriched(spark, data_dir))


def region_yearly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return AN.region_yearly_prices(_geo(spark, data_dir))


def top_streets_by_volume(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return AN.top_streets_by_volume(enriched(spark, data_dir), k)


def district_growth_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return AN.district_growth_ranking(area_growth_district(spark, data_dir))


def rolling_12m_district_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return AN.rolling_12m_district_prices(enriched(spark, data_dir))


def affordability_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly lower-quartile and median price per district, with their growth and an entry-pressure flag."""
    return AN.affordability_by_district(enriched(spark, data_dir))


def district_mix_adjusted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly district price index with a fixed mix of property type and build status."""
    return AN.district_mix_adjusted_index(enriched(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return AN.price_outliers(enriched(spark, data_dir))


def seasonality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return AN.seasonality_index(enriched(spark, data_dir))


def price_heat_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return AN.price_heat_grid(_geo(spark, data_dir))


def street_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return AN.street_spelling_variants(enriched(spark, data_dir))


def postcode_sector_yearly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return AN.postcode_sector_yearly_prices(enriched(spark, data_dir))


def street_single_county_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warning rows: street and postcode-prefix pairs found in several counties."""
    return Q.check_street_single_county(enriched(spark, data_dir))


def postcode_coverage_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    return geography.postcode_coverage_by_county(staged(spark, data_dir), read_table(spark, data_dir, "postcode_directory"))


def sales_in_terminated_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return geography.sales_in_terminated_postcodes(staged(spark, data_dir), read_table(spark, data_dir, "postcode_directory"))


def check_staged_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.staged_not_null(staged(spark, data_dir))


def check_staged_unique_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_unique(staged(spark, data_dir), "transaction_id")


def check_raw_accepted_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.raw_accepted_codes(read_table(spark, data_dir, "price_paid"))


def check_transaction_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_transaction_rules(cleaning.transactions(enriched(spark, data_dir)))


def check_street_yearly_key_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.street_yearly_key_repeats(marts.street_yearly_prices(enriched(spark, data_dir)))


def duplicate_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_records(read_table(spark, data_dir, "price_paid"))


def change_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.change_record_audit(read_table(spark, data_dir, "price_paid"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every declared rule over the staged, enriched and stored mart tables, one row per rule."""
    tables = stored_marts(spark, data_dir)
    checked = {name: tables[name] for name in Q.KEY_RULES}
    return Q.quality_report(checked, Q.check_street_single_county(tables["enriched_sales"]))

