"""Jobs for investment guidance, new-build estates, harmonised places and the like-for-like index."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from terrace.jobs.analysis import area_growth_district
from terrace.jobs.changes import snapshot
from terrace.jobs.marts import enriched
from terrace.operators.cleaning import enrich_sales, open_market_only, stage_sales
from terrace.operators.geography import enrich_geography
from terrace.operators.homes import link_homes
from terrace.operators.places import harmonise_places
from terrace.plans import holding, hot_spots, outlook, price_groups, price_levels, valuation
from terrace.plans.analysis import price_heat_grid
from terrace.sources import summaries
from terrace.sources.tables import read_table, table_path
from terrace.sources.warehouse import publish_table, source_mark


def _current_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_sales(stage_sales(snapshot(spark, data_dir)))


def _current_open_market(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_market_only(_current_sales(spark, data_dir))


def growth_guide_backtest(spark: SparkSession, data_dir: str, k: int = 10, min_sales: int = 20) -> DataFrame:
    """Whether districts with the strongest past growth went on to beat the nation, per base year."""
    return outlook.growth_guide_backtest(enriched(spark, data_dir), k, min_sales)


def new_build_estate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """New-build estates, and how the premium of their homes fades over the years."""
    return outlook.new_build_estates(_current_open_market(spark, data_dir))


def harmonise_sale_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched sales with one town, district and county for each street and postcode sector."""
    return harmonise_places(enriched(spark, data_dir))


def monthly_district_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly district price index with the mix of homes held constant; its sums are stored as ``district_month_sums``."""
    cells = publish_table(outlook.month_cells(_current_open_market(spark, data_dir)), "district_month_sums")
    return outlook.district_month_index(cells)


def comparable_sales_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every open-market sale beside the median price of similar sales within 1 km in the year before it.

    The located sales are stored as ``located_sales``, since several steps read them.
    """
    sales = enrich_geography(_current_open_market(spark, data_dir), read_table(spark, data_dir, "postcode_directory"))
    sales = sales.dropna(subset=["sale_price_gbp", "property_type", "latitude", "longitude"])
    columns = ["transaction_id", "sale_date", "property_type", "postcode", "sale_price_gbp", "latitude", "longitude"]
    return valuation.comparable_sales_valuation(publish_table(sales.select(*columns), "located_sales"))


def sales_in_todays_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale price restated at the latest price level of its district."""
    return price_levels.in_todays_money(_current_sales(spark, data_dir), monthly_district_price_index(spark, data_dir))


def district_price_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The turning points of each district's prices, and the growth between them."""
    return price_levels.price_phases(monthly_district_price_index(spark, data_dir))


def price_growth_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map cells whose neighbourhood grew unusually strongly or weakly."""
    located = enrich_geography(enriched(spark, data_dir), read_table(spark, data_dir, "postcode_directory"))
    return hot_spots.price_growth_hot_spots(price_heat_grid(located))


def home_holding_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long homes are held in each county before they are sold again."""
    return holding.home_holding_times(snapshot(spark, data_dir))


def link_sales_to_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current sale with the home it belongs to, whatever the spelling of its address."""
    return link_homes(snapshot(spark, data_dir))


def district_price_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Districts grouped by how their prices moved; their paths are stored as ``district_price_paths``."""
    paths = publish_table(price_groups.district_paths(area_growth_district(spark, data_dir)), "district_price_paths")
    return price_groups.district_price_groups(paths)


def statistics_for_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, median price and number of streets per county in each market event's period.

    The answers come from stored daily summaries.  Sales are read only if their
    files have changed, and only the days that differ are summarised anew.
    """
    source = table_path(data_dir, "price_paid")
    name = f"day_summaries_{hashlib.sha1(source.encode()).hexdigest()[:12]}"
    summaries.update_summaries(_current_sales(spark, data_dir), name, source_mark(spark, source))
    return summaries.answer_periods(summaries.read_summaries(spark, name), read_table(spark, data_dir, "market_events"))
