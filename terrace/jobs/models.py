"""Jobs for repeat sales, the hedonic price model and the district growth forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from terrace.jobs.changes import snapshot
from terrace.jobs.marts import enriched
from terrace.plans import models as MO
from terrace.plans import repeat_sales as RS
from terrace.sources.tables import read_table


def repeat_sales_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each resale of an address paired with its previous sale."""
    return RS.repeat_sales_pairs(snapshot(spark, data_dir))


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly repeat-sales price index per county, base year 100."""
    return RS.repeat_sales_index(RS.repeat_sales_pairs(snapshot(spark, data_dir), with_county=True))


def region_repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly repeat-sales price index per region of the address's postcode, base year 100."""
    pairs = RS.repeat_sales_pairs(snapshot(spark, data_dir), with_postcode_key=True)
    return RS.region_repeat_sales_index(pairs, read_table(spark, data_dir, "postcode_directory"))


def address_sale_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale history of every address sold more than once."""
    return RS.address_sale_history(snapshot(spark, data_dir))


def hedonic_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model value of every enriched sale from a log-price regression."""
    return MO.hedonic_price_model(enriched(spark, data_dir))


def district_growth_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next year's mean price growth per district from its trend."""
    return MO.district_growth_forecast(enriched(spark, data_dir))
