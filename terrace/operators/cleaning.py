"""Cleaning and enrichment: raw records to staged and enriched sales.

Each step is one projection or filter, so Catalyst collapses the chain into
a single scan-filter-project stage and pushes the status filter into the
Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.functions import columns as C
from terrace.schema import FLAT_LABEL

ADDRESS_TEXT = ["flat_number", "house_number_or_name", "street", "locality", "town_city", "district", "county"]

STAGED_COLUMNS = [
    "transaction_id", "sale_price_gbp", "sale_date", "sale_year", "sale_month", "postcode",
    "property_type", "build_status", "tenure", "flat_number", "house_number_or_name", "street",
    "locality", "town_city", "district", "county", "ppd_category", "record_status",
]

ENRICHED_COLUMNS = [
    "transaction_id", "sale_date", "sale_year", "sale_month", "sale_price_gbp", "property_type",
    "build_status", "tenure", "ppd_category", "postcode", "flat_number", "house_number_or_name",
    "street", "locality", "town_city", "district", "county", "region", "local_authority_name",
    "latitude", "longitude", "is_london", "is_new_build", "is_leasehold", "is_additional_ppd",
    "price_band",
]

TRANSACTION_COLUMNS = [
    "transaction_id", "sale_date", "sale_year", "sale_month", "sale_price_gbp", "price_band",
    "property_type", "build_status", "tenure", "ppd_category", "is_london", "is_new_build",
    "is_leasehold", "is_additional_ppd", "region", "local_authority_name", "county", "district",
    "town_city", "locality", "postcode", "latitude", "longitude", "flat_number",
    "house_number_or_name", "street",
]


def drop_deleted(raw: DataFrame) -> DataFrame:
    """Keep records whose status is not 'D'; a NULL status is dropped too."""
    return raw.filter(F.col("record_status") != F.lit("D"))


def blank_to_null(df: DataFrame, cols: list[str] = ADDRESS_TEXT) -> DataFrame:
    """Turn exactly '' into NULL in ``cols``; nothing is trimmed."""
    return df.withColumns({c: C.blank_to_null(c) for c in cols})


def stage_sales(raw: DataFrame) -> DataFrame:
    """Clean and decode raw records, dropping deleted ones.

    Repeated rows and repeated ids stay; change records are not applied here
    (see ``terrace.operators.changes`` for that).
    """
    sale_date = C.parse_sale_date("transfer_date")
    return drop_deleted(raw).select(
        F.col("transaction_id"),
        F.col("price").alias("sale_price_gbp"),
        sale_date.alias("sale_date"),
        F.year(sale_date).alias("sale_year"),
        F.month(sale_date).alias("sale_month"),
        F.col("postcode"),
        C.decode_property_type("property_type").alias("property_type"),
        C.decode_build_status("old_new").alias("build_status"),
        C.decode_tenure("duration").alias("tenure"),
        C.blank_to_null("saon").alias("flat_number"),
        C.blank_to_null("paon").alias("house_number_or_name"),
        C.blank_to_null("street").alias("street"),
        C.blank_to_null("locality").alias("locality"),
        C.blank_to_null("town").alias("town_city"),
        C.blank_to_null("district").alias("district"),
        C.blank_to_null("county").alias("county"),
        C.decode_ppd_category("ppd_category").alias("ppd_category"),
        F.col("record_status"),
    )


def geography_defaults(df: DataFrame) -> DataFrame:
    """Placeholder geography: region 'Unknown', the rest NULL."""
    return df.withColumns(
        {
            "region": F.lit("Unknown"),
            "local_authority_name": F.lit(None).cast("string"),
            "latitude": F.lit(None).cast("double"),
            "longitude": F.lit(None).cast("double"),
        }
    )


def sale_flags(df: DataFrame) -> DataFrame:
    """Three-valued sale flags; a NULL input gives a NULL flag."""
    return df.withColumns(
        {
            "is_london": C.is_london("county"),
            "is_new_build": F.col("build_status") == F.lit("New Build"),
            "is_leasehold": F.col("tenure") == F.lit("Leasehold"),
            "is_additional_ppd": F.col("ppd_category") == F.lit("Additional"),
        }
    )


def enrich_sales(staged: DataFrame) -> DataFrame:
    """Add placeholder geography, flags and the price band; every row is kept."""
    out = sale_flags(geography_defaults(staged))
    out = out.withColumn("price_band", C.price_band("sale_price_gbp"))
    return out.select(*ENRICHED_COLUMNS)


def transactions(enriched: DataFrame) -> DataFrame:
    """The sale fact table: the enriched columns in fact-table order."""
    return enriched.select(*TRANSACTION_COLUMNS)


def require_address(df: DataFrame, cols: list[str]) -> DataFrame:
    """Keep rows where every column in ``cols`` is present."""
    return df.dropna(subset=cols)


def comparable_tenure(df: DataFrame) -> DataFrame:
    """Leaseholds, and freeholds of a known type that is not a flat."""
    tenure, ptype = F.col("tenure"), F.col("property_type")
    return df.filter(
        (tenure == F.lit("Leasehold"))
        | ((tenure == F.lit("Freehold")) & ptype.isNotNull() & (ptype != F.lit(FLAT_LABEL)))
    )


def open_market_only(df: DataFrame) -> DataFrame:
    """Standard open-market sales only; additional-category and NULL are dropped."""
    return df.filter(F.col("ppd_category") == F.lit("Standard"))


def with_postcode_parts(df: DataFrame) -> DataFrame:
    """Add ``postcode_sector`` and ``has_postcode``."""
    return df.withColumns(
        {"postcode_sector": C.postcode_sector("postcode"), "has_postcode": C.has_postcode("postcode")}
    )
