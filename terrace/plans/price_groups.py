"""Groups of districts whose prices moved alike over the years.

The grouping is k-means from many starts at once.  Each step is one pass over the
districts' paths: every district finds its nearest centre for each start, and the
sums per start and group give the next centres.  Only centres reach the driver.

Starts are drawn by hashes of the district names, and sums are taken over whole
numbers, so the same input gives the same groups however it is spread.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

GROUPS, STARTS, ROUNDS = 6, 32, 40
#: The search ends when no start gets better by more than this share in a round.
LEAST_GAIN = 0.001
#: Paths are summed in units of 1 / SCALE.
SCALE = 1e9


def district_paths(growth: DataFrame) -> DataFrame:
    """One row per district, with its ``path``: log mean prices less their mean, NULL where a year is missing.

    The years are those in which more than half of the districts have a price.
    """
    priced = growth.where("avg_price_gbp > 0").select("district", "sale_year", F.log("avg_price_gbp").alias("level"))
    districts = priced.select("district").distinct()
    years = priced.groupBy("sale_year").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") * 2 > districts.agg(F.count(F.lit(1))).scalar())
    rows = priced.join(years.select("sale_year"), "sale_year", "left_semi").groupBy("district").agg(
        F.array_sort(F.collect_list(F.struct("sale_year", "level"))).alias("rows"), F.avg("level").alias("mean"))
    whole = rows.where(F.size("rows") == years.agg(F.count(F.lit(1))).scalar())
    return districts.join(whole.select("district", F.transform("rows.level", lambda x: x - F.col("mean")).alias("path")), "district", "left")


def nearest(centres: np.ndarray) -> Column:
    """For each start, the nearest of its ``centres`` (start, group, year) to ``path`` and the squared distance."""
    @pandas_udf("struct<group:array<int>,error:array<double>>")
    def find(paths: pd.Series) -> pd.DataFrame:
        groups, errors = [], []
        for path in paths:
            error = ((centres - np.asarray(path)) ** 2).sum(axis=2)
            groups.append(error.argmin(axis=1).astype("int32"))
            errors.append(error.min(axis=1))
        return pd.DataFrame({"group": groups, "error": errors})

    return find("path")


def _by_start(paths: DataFrame, centres: np.ndarray) -> DataFrame:
    found = paths.withColumn("near", nearest(centres))
    return found.select("district", "path", F.posexplode(F.arrays_zip("near.group", "near.error")).alias("start", "at")).select("district", "path", "start", "at.*")


def starting_centres(paths: DataFrame, groups: int) -> np.ndarray:
    """Spread-out districts for each start: the further from those drawn before, the likelier one is drawn."""
    centres = np.zeros((STARTS, 0, len(paths.first()["path"])))
    for step in range(groups):
        if step:
            rows = _by_start(paths, centres)
        else:
            rows = paths.select("district", "path", F.explode(F.sequence(F.lit(0), F.lit(STARTS - 1))).alias("start"), F.lit(1.0).alias("error"))
        share = (F.pmod(F.xxhash64("district", "start", F.lit(step)), F.lit(1 << 40)) + 1) / F.lit(float((1 << 40) + 1))
        wait = F.when(F.col("error") > 0, -F.log(share) / F.col("error")).otherwise(F.lit(float("inf")))
        drawn = rows.groupBy("start").agg(F.min_by("path", F.struct(wait, F.col("district"))).alias("path")).orderBy("start").collect()
        centres = np.concatenate([centres, np.array([r["path"] for r in drawn])[:, None]], axis=1)
    return centres


def best_centres(paths: DataFrame, groups: int) -> np.ndarray:
    """The centres with the smallest sum of squared distances among all starts, shape (1, group, year)."""
    centres = starting_centres(paths, groups)
    units = [F.sum(F.round(F.get("path", F.lit(k)) * SCALE).cast("long")).alias(f"y{k}") for k in range(centres.shape[2])]
    before = np.full(STARTS, np.inf)
    for _ in range(ROUNDS):
        sums = _by_start(paths, centres).groupBy("start", "group").agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.round(F.col("error") * SCALE).cast("long")).alias("error"), *units).collect()
        errors, moved = np.zeros(STARTS), centres.copy()
        for r in sums:
            errors[r["start"]] += r["error"]
            moved[r["start"], r["group"]] = np.array(r[4:], float) / SCALE / r["n"]
        if np.all(errors >= before * (1 - LEAST_GAIN)):
            break
        centres, before = moved, errors
    return centres[[errors.argmin()]]


def without_empty_groups(grouped: DataFrame, groups: int) -> DataFrame:
    """Give each empty group the district furthest from its centre; none is taken that its group can't spare."""
    used = {r[0] for r in grouped.select("price_group").distinct().collect()}
    empty = [g for g in range(1, groups + 1) if g not in used]
    if not empty:
        return grouped
    spare = F.row_number().over(Window.partitionBy("price_group").orderBy("error", "district")) > 1
    moved = grouped.withColumn("spare", spare).where("spare").orderBy(F.desc("error"), "district").limit(len(empty)).collect()
    new = grouped.sparkSession.createDataFrame([(r["district"], g) for r, g in zip(moved, empty)], "district string, new_group int")
    return grouped.join(new, "district", "left").withColumn("price_group", F.coalesce("new_group", "price_group")).drop("new_group")


def district_price_groups(paths: DataFrame, groups: int = GROUPS) -> DataFrame:
    """Each district's group, the group's size, and how far the district's path lies from the group's mean path.

    ``paths`` is read once per step, so it should be stored.  Districts without a
    whole path are in no group; if there are fewer than ``groups`` others, each is its own.
    """
    whole = paths.where("path is not null")
    groups = min(groups, whole.count())
    if not groups:
        return paths.select("district", F.lit(None).cast("int").alias("price_group"), F.lit(None).cast("long").alias("group_districts"),
                            F.lit(None).cast("double").alias("distance"))
    near = whole.withColumn("near", nearest(best_centres(whole, groups)))
    grouped = near.select("district", "path", (F.get("near.group", F.lit(0)) + 1).alias("price_group"), F.get("near.error", F.lit(0)).alias("error"))
    grouped = without_empty_groups(grouped, groups)
    years = len(whole.first()["path"])
    centre = F.array(*[F.avg(F.get("path", F.lit(k))) for k in range(years)])
    centres = grouped.groupBy("price_group").agg(F.count(F.lit(1)).alias("group_districts"), centre.alias("centre"))
    gaps = F.zip_with("path", "centre", lambda x, y: (x - y) * (x - y))
    distance = F.sqrt(F.aggregate(gaps, F.lit(0.0), lambda total, x: total + x))
    placed = grouped.join(centres, "price_group").select("district", "price_group", "group_districts", distance.alias("distance"))
    return paths.select("district").join(placed, "district", "left")
