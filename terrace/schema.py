"""Declared schemas of the input tables and the published code lists.

Types are declared, never inferred, so a reader sees the same columns
whatever the files hold.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 columns of a published sale record, in publication order.
RAW_COLUMNS = [
    "transaction_id",
    "price",
    "transfer_date",
    "postcode",
    "property_type",
    "old_new",
    "duration",
    "paon",
    "saon",
    "street",
    "locality",
    "town",
    "district",
    "county",
    "ppd_category",
    "record_status",
]

RAW_SCHEMA = T.StructType(
    [
        T.StructField(name, T.LongType() if name == "price" else T.StringType(), True)
        for name in RAW_COLUMNS
    ]
)

UPDATE_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), True),
        T.StructField("published", T.TimestampNTZType(), True),
        *RAW_SCHEMA.fields,
    ]
)

FEED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

POSTCODE_DIRECTORY_SCHEMA = T.StructType(
    [
        T.StructField("postcode", T.StringType(), True),
        T.StructField("region", T.StringType(), True),
        T.StructField("local_authority_name", T.StringType(), True),
        T.StructField("latitude", T.DoubleType(), True),
        T.StructField("longitude", T.DoubleType(), True),
        T.StructField("introduced", T.DateType(), True),
        T.StructField("terminated", T.DateType(), True),
    ]
)

MARKET_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event", T.StringType(), True),
        T.StructField("start_date", T.DateType(), True),
        T.StructField("end_date", T.DateType(), True),
        T.StructField("scope", T.StringType(), True),
    ]
)

TABLE_SCHEMAS = {
    "price_paid": RAW_SCHEMA,
    "price_paid_updates": UPDATE_SCHEMA,
    "ppd_feed_lines": FEED_LINE_SCHEMA,
    "postcode_directory": POSTCODE_DIRECTORY_SCHEMA,
    "market_events": MARKET_EVENT_SCHEMA,
}

# Published code lists and their labels, as the sale register defines them.
PROPERTY_TYPE_LABELS = {
    "D": "Detached",
    "S": "Semi-Detached",
    "T": "Terraced",
    "F": "Flat/Maisonette",
    "O": "Other",
}
BUILD_STATUS_LABELS = {"Y": "New Build", "N": "Established"}
TENURE_LABELS = {"F": "Freehold", "L": "Leasehold"}
PPD_CATEGORY_LABELS = {"A": "Standard", "B": "Additional"}
RECORD_STATUS_CODES = ["A", "C", "D"]

# Accepted raw codes per column, for the code-list check.
ACCEPTED_RAW_CODES = {
    "property_type": list(PROPERTY_TYPE_LABELS),
    "old_new": list(BUILD_STATUS_LABELS),
    "duration": list(TENURE_LABELS),
    "ppd_category": list(PPD_CATEGORY_LABELS),
    "record_status": RECORD_STATUS_CODES,
}

# Price bands: (label, inclusive lower bound, exclusive upper bound or None).
# The dash in the middle bands is an en dash (U+2013).
PRICE_BANDS = [
    ("Under £100k", 0, 100000),
    ("£100k–£250k", 100000, 250000),
    ("£250k–£500k", 250000, 500000),
    ("£500k–£1m", 500000, 1000000),
    ("Over £1m", 1000000, None),
]

LONDON_COUNTY = "GREATER LONDON"
FLAT_LABEL = "Flat/Maisonette"
HOUSE_LABELS = ["Detached", "Semi-Detached", "Terraced"]

# A street location: the grain of the street yearly price series.
LOCATION = ["street", "county", "district", "town_city", "postcode_sector", "has_postcode"]
# The narrower key the original street series matched and windowed on.
SECTOR_MATCH = ["street", "postcode_sector", "county"]
