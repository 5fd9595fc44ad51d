"""Jobs for the staged and enriched views, the fact table and the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.operators import cleaning
from terrace.plans import marts
from terrace.schema import RAW_COLUMNS
from terrace.sources.feed import RAW_SALES, loaded_lines
from terrace.sources.merge import write_partitions
from terrace.sources.tables import read_table, table_path
from terrace.sources.warehouse import current_build, publish_table, publish_view, source_mark, stored_path


def load_raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the published records unchanged, with their declared schema, in the raw sales table.

    They fill one partition of it, beside those of the loaded feed files.
    """
    source = F.lit("price_paid").alias("file_name")
    none = [F.lit(None).cast(kind).alias(name) for name, kind in (("line_id", "long"), ("line_no", "int"))]
    rows = read_table(spark, data_dir, "price_paid").select(source, *none, *RAW_COLUMNS)
    write_partitions(rows, stored_path(spark, RAW_SALES), ["file_name"], together=True)
    return loaded_lines(spark).where(F.col("file_name") == "price_paid").select(*RAW_COLUMNS)


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.stage_sales(read_table(spark, data_dir, "price_paid"))


def enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.enrich_sales(staged(spark, data_dir))


def stage_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned and decoded sales, published as the view ``staged_sales``."""
    return publish_view(staged(spark, data_dir), "staged_sales")


def enrich_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged sales with placeholder geography, flags and price band, as the view ``enriched_sales``."""
    return publish_view(enriched(spark, data_dir), "enriched_sales")


def build_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sale fact table, stored partitioned by ``sale_year`` and replaced in full."""
    return publish_table(cleaning.transactions(enriched(spark, data_dir)), "transactions", partition_by=["sale_year"], in_place=True)


def street_yearly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-filled yearly street prices keyed on the whole location, stored."""
    return publish_table(marts.street_yearly_prices(enriched(spark, data_dir)), "street_yearly_prices")


def street_yearly_prices_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street yearly prices matched on street, sector and county only."""
    return marts.street_yearly_prices(enriched(spark, data_dir), match="sector")


def street_yearly_prices_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street yearly prices with sketch medians, for very large groups."""
    return marts.street_yearly_prices(enriched(spark, data_dir), approx=True)


def price_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-on-year change and rolling mean, built from the stored street yearly table, stored."""
    return publish_table(marts.price_trends(street_yearly_prices(spark, data_dir)), "price_trends")


def price_trends_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trends over the sector-matched street yearly rows."""
    return marts.price_trends(street_yearly_prices_sector(spark, data_dir), match="sector")


def newbuild_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """New-build premium per year, location and property type, stored."""
    return publish_table(marts.newbuild_premium(enriched(spark, data_dir)), "newbuild_premium")


def missing_postcode_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing postcode report, stored as ``missing_postcode``."""
    return publish_table(marts.missing_postcode(enriched(spark, data_dir)), "missing_postcode")


def search_streets(spark: SparkSession, data_dir: str, pattern: str = "MILL", sector: str = "JA1 2") -> DataFrame:
    """Street yearly rows found by part of the street name or by exact sector."""
    return marts.search_streets(marts.street_yearly_prices(enriched(spark, data_dir)), pattern, sector)


MART_TABLES = ["transactions", "street_yearly_prices", "price_trends", "newbuild_premium", "missing_postcode"]


def build_marts(staged_sales: DataFrame, source: str = "") -> dict[str, DataFrame]:
    """Build and store every mart from staged sales; returns the staged and enriched views and the stored tables.

    The raw records are parsed once: the fact table is stored first and the
    other marts read their few columns from it.  Each table is a new build, so
    running readers keep theirs and a stopped run leaves nothing that is read.
    """
    st = publish_view(staged_sales, "staged_sales")
    en = publish_view(cleaning.enrich_sales(st), "enriched_sales")
    facts = publish_table(cleaning.transactions(en), "transactions", partition_by=["sale_year"], source=source, in_place=True)
    sales = facts.select(*cleaning.ENRICHED_COLUMNS)
    street = publish_table(marts.street_yearly_prices(sales), "street_yearly_prices", source=source)
    return {
        "staged_sales": st,
        "enriched_sales": en,
        "transactions": facts,
        "street_yearly_prices": street,
        "price_trends": publish_table(marts.price_trends(street), "price_trends", source=source),
        "newbuild_premium": publish_table(marts.newbuild_premium(sales), "newbuild_premium", source=source),
        "missing_postcode": publish_table(marts.missing_postcode(sales), "missing_postcode", source=source),
    }


def stored_marts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The views and marts as ``build_marts`` returns them, built only if those stored aren't of these records."""
    source = source_mark(spark, table_path(data_dir, "price_paid"))
    builds = {name: current_build(spark, name, source) for name in MART_TABLES}
    if not all(builds.values()):
        return build_marts(staged(spark, data_dir), source)
    views = {"staged_sales": stage_sales(spark, data_dir), "enriched_sales": enrich_sales(spark, data_dir)}
    return views | {name: publish_view(spark.read.parquet(path), name) for name, path in builds.items()}


def build_all_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store every mart from the raw records; one row per stored table with its row count.

    Staged and enriched sales are published as views; see ``build_marts``.
    """
    stored = build_marts(staged(spark, data_dir), source_mark(spark, table_path(data_dir, "price_paid")))
    counts = [
        stored[name].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name in MART_TABLES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
