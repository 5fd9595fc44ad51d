"""Parts of the map where strong or weak price growth clusters beyond chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Standard errors beyond which a neighbourhood counts as unusual.
UNUSUAL = 1.96


def price_growth_hot_spots(grid: DataFrame, cells_per_degree: int = 10) -> DataFrame:
    """Growth of every map cell, and how far its neighbourhood's mean lies from that of all cells.

    ``grid`` has the mean price of each cell and year.  A cell sends its growth
    to itself and the eight around it, so neighbours meet by grouping.
    """
    priced = grid.where("avg_price_gbp > 0").groupBy("cell_lat", "cell_lon").agg(
        F.min("sale_year").alias("first"), F.max("sale_year").alias("last"),
        F.min_by("avg_price_gbp", "sale_year").alias("from"), F.max_by("avg_price_gbp", "sale_year").alias("to")).where("last > first")
    growth = F.pow(F.col("to") / F.col("from"), F.lit(1.0) / (F.col("last") - F.col("first"))) - 1
    place = [F.round(F.col(f"cell_{a}") * cells_per_degree).cast("long").alias(a) for a in ("lat", "lon")]
    cells = priced.select("cell_lat", "cell_lon", growth.alias("growth"), *place)

    sent = cells.select("growth", "lat", "lon")
    for axis in ("lat", "lon"):
        sent = sent.withColumn(axis, F.explode(F.array(*[F.col(axis) + k for k in (-1, 0, 1)])))
    around = sent.groupBy("lat", "lon").agg(F.count("*").cast("int").alias("neighbourhood_cells"), F.avg("growth").alias("neighbourhood_growth"))

    whole = cells.agg(F.struct(F.count("*").alias("n"), F.avg("growth").alias("mean"), F.stddev_pop("growth").alias("spread")).alias("w")).scalar()
    found = cells.join(around, ["lat", "lon"]).withColumn("w", whole)
    n, k = F.col("w.n"), F.col("neighbourhood_cells")
    error = F.col("w.spread") * F.sqrt(F.try_divide((n - k).cast("double"), (k * (n - 1)).cast("double")))
    z = F.try_divide(F.col("neighbourhood_growth") - F.col("w.mean"), error)
    return found.withColumn("z_score", z).select(
        "cell_lat", "cell_lon", "growth", "neighbourhood_cells", "neighbourhood_growth", "z_score",
        F.when(F.col("z_score") >= UNUSUAL, "hot").when(F.col("z_score") <= -UNUSUAL, "cold").otherwise("none").alias("spot"))
