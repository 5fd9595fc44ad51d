"""One town, district and county for all sales of a street."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.functions import columns as C
from terrace.operators.cleaning import ENRICHED_COLUMNS

STREET = ["street", "postcode_sector"]
PLACE = ["town_city", "district", "county"]


def harmonise_places(enriched: DataFrame) -> DataFrame:
    """Give the sales of one street and postcode sector the place that most of them carry.

    Only whole places count as votes; ties go to the first in code point
    order.  Sales without a street or sector, and streets without any whole
    place, keep what they have.  ``place_changed`` tells which rows differ.
    """
    sales = enriched.withColumn("postcode_sector", C.postcode_sector("postcode"))
    votes = sales.dropna(subset=[*STREET, *PLACE]).groupBy(*STREET, *PLACE).agg(F.count("*").alias("n"))
    chosen = votes.groupBy(*STREET).agg(F.min(F.struct((-F.col("n")).alias("order"), *PLACE)).alias("place"))
    joined = sales.join(chosen, STREET, "left")

    resolved = {name: F.coalesce(F.col(f"place.{name}"), F.col(name)) for name in PLACE}
    same = F.lit(True)
    for name in PLACE:
        same = same & resolved[name].eqNullSafe(F.col(name))
    resolved["is_london"] = C.is_london(resolved["county"])
    return joined.select(*[resolved[c].alias(c) if c in resolved else c for c in ENRICHED_COLUMNS], (~same).alias("place_changed"))
