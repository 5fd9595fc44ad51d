"""Analyses of where prices go: past growth as a guide, new-build estates, and a like-for-like monthly index.

Each one reduces the sales to counts and totals first.  All later joins and
windows run over those small rows, so a busy district or street costs no
single task more than its years or months.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrace.functions import columns as C
from terrace.operators.cleaning import with_postcode_parts
from terrace.schema import BUILD_STATUS_LABELS, PROPERTY_TYPE_LABELS, TENURE_LABELS

PRICE = "sale_price_gbp"
ESTATE = ["street", "postcode_sector"]
ESTATE_MIN_SALES = 5
MONTH = ["district", "sale_year", "sale_month"]
TRAITS = {
    "property_type": list(PROPERTY_TYPE_LABELS.values()),
    "build_status": list(BUILD_STATUS_LABELS.values()),
    "tenure": list(TENURE_LABELS.values()),
}


def growth_guide_backtest(enriched: DataFrame, k: int = 10, min_sales: int = 20) -> DataFrame:
    """Whether the ``k`` districts with the greatest three-year growth beat the nation in the next year.

    A district counts for a base year if it has ``min_sales`` sales three
    years before, in the base year and in the year after.
    """
    sales = enriched.filter(F.col("district").isNotNull() & (F.col(PRICE) > 0))
    yearly = sales.groupBy("district", "sale_year").agg(F.count("*").alias("sales"), F.sum(PRICE).alias("total"))
    national = yearly.groupBy("sale_year").agg((F.sum("total") / F.sum("sales")).alias("mean"))
    means = yearly.filter(F.col("sales") >= min_sales).select("district", "sale_year", (F.col("total") / F.col("sales")).alias("mean"))

    def shifted(rows: DataFrame, years: int, name: str) -> DataFrame:
        """Means under the base year that lies ``years`` before them."""
        return rows.withColumns({"sale_year": F.col("sale_year") - years}).withColumnRenamed("mean", name)

    keys = ["district", "sale_year"]
    growth = means.join(shifted(means, -3, "earlier"), keys).join(shifted(means, 1, "later"), keys)
    growth = growth.select(*keys, C.percent_change("mean", "earlier").alias("past"), C.percent_change("later", "mean").alias("next"))
    nation = national.join(shifted(national, 1, "later"), "sale_year")
    nation = nation.select("sale_year", C.percent_change("later", "mean").alias("national"))

    best_first = Window.partitionBy("sale_year").orderBy(F.desc("past"), "district")
    ranked = growth.withColumn("picked", F.row_number().over(best_first) <= k).join(nation, "sale_year")
    return ranked.groupBy(F.col("sale_year").alias("base_year")).agg(
        F.count("*").alias("eligible"),
        F.count_if("picked").alias("picks"),
        F.avg(F.when(F.col("picked"), F.col("next"))).alias("picks_next_growth_pct"),
        F.avg("next").alias("eligible_next_growth_pct"),
        F.max("national").alias("national_next_growth_pct"),
        F.count_if(F.col("picked") & (F.col("next") > F.col("national"))).alias("picks_beating_nation"),
    )


def new_build_estates(open_market: DataFrame) -> DataFrame:
    """Yearly premium of the homes on new-build estates over established homes of their district.

    A street and postcode sector is an estate if most of its sales in its
    first two years are new builds.  The benchmark of a sale is the mean price
    of established homes off the estates, of its district, type and year.
    """
    sales = with_postcode_parts(open_market).dropna(subset=ESTATE).filter(F.col(PRICE) > 0)
    cells = sales.groupBy(*ESTATE, "sale_year", "district", "property_type", "build_status").agg(
        F.count("*").alias("n"), F.sum(PRICE).alias("total"))
    new = F.when(F.col("build_status") == "New Build", F.col("n")).otherwise(0)

    place = Window.partitionBy(*ESTATE)
    early = cells.withColumn("first_year", F.min("sale_year").over(place)).filter(F.col("sale_year") <= F.col("first_year") + 1)
    early = early.groupBy(*ESTATE, "first_year").agg(F.sum("n").alias("early"), F.sum(new).alias("early_new"))
    estates = early.filter((F.col("early") >= ESTATE_MIN_SALES) & (2 * F.col("early_new") > F.col("early")))
    tagged = cells.join(estates.select(*ESTATE, "first_year"), ESTATE, "left")

    around = ["district", "property_type", "sale_year"]
    off_estate = tagged.filter(F.col("first_year").isNull() & (F.col("build_status") == "Established"))
    benchmark = off_estate.groupBy(*around).agg((F.sum("total") / F.sum("n")).alias("benchmark"))
    on_estate = tagged.filter(F.col("first_year").isNotNull()).join(benchmark, around, "left")
    compared = F.when(F.col("benchmark").isNotNull(), F.col("n"))
    yearly = on_estate.groupBy(*ESTATE, "first_year", "sale_year").agg(
        F.sum("n").alias("sales"),
        F.sum(new).alias("new_build_sales"),
        ((F.sum(F.col("total") / F.col("benchmark")) / F.sum(compared) - 1) * 100).alias("premium_pct"),
    )
    first = F.max(F.when(F.col("sale_year") == F.col("first_year"), F.col("premium_pct"))).over(place)
    return yearly.withColumn("premium_change", F.col("premium_pct") - first)


def month_cells(open_market: DataFrame) -> DataFrame:
    """Sale counts and sums of log prices per district and month, in all and for each trait and pair of traits."""
    sales = open_market.dropna(subset=["district", *TRAITS]).filter(F.col(PRICE) > 0)
    cells = sales.groupBy(*MONTH, *TRAITS).agg(F.count("*").alias("n"), F.sum(F.ln(PRICE)).alias("logs"))
    has = _traits()
    columns = [F.sum("n").alias("n"), F.sum("logs").alias("logs")]
    for i, one in enumerate(has):
        columns.append(F.sum(F.when(one, F.col("logs")).otherwise(0.0)).alias(f"logs_{i}"))
        columns += [F.sum(F.when(one & other, F.col("n")).otherwise(0)).alias(f"n_{i}_{j}") for j, other in enumerate(has[: i + 1])]
    return cells.groupBy(*MONTH).agg(*columns)


def _traits() -> list[Column]:
    return [F.col(name) == label for name, labels in TRAITS.items() for label in labels]


def trait_effects(cells: DataFrame) -> list[float]:
    """Least-squares effect of each trait on the log price, with a free level for every district and month.

    The levels drop out when each month's means are taken off, which leaves
    one small system of sums, as large as the list of traits.
    """
    size = len(_traits())
    n = F.col("n")
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    squares = [F.sum(F.col(f"n_{i}_{j}") - F.col(f"n_{i}_{i}") * F.col(f"n_{j}_{j}") / n) for i, j in pairs]
    products = [F.sum(F.col(f"logs_{i}") - F.col(f"n_{i}_{i}") * F.col("logs") / n) for i in range(size)]
    sums = [x or 0.0 for x in cells.agg(*[c.alias(f"s{k}") for k, c in enumerate(squares + products)]).first()]
    system = np.zeros((size, size))
    for (i, j), value in zip(pairs, sums):
        system[i, j] = system[j, i] = value
    return np.linalg.lstsq(system, np.array(sums[len(pairs):]), rcond=1e-10)[0].tolist()


def district_month_index(cells: DataFrame) -> DataFrame:
    """Monthly price index per district with the traits of the homes held constant, beside the plain one.

    Both are 100 in a district's first month with sales.
    """
    mean = F.col("logs") / F.col("n")
    mix = sum((F.lit(effect) * F.col(f"n_{i}_{i}") / F.col("n") for i, effect in enumerate(trait_effects(cells))), F.lit(0.0))
    levels = cells.select(*MONTH, F.col("n").alias("sales"), mean.alias("mean"), (mean - mix).alias("level"))
    start = Window.partitionBy("district").orderBy("sale_year", "sale_month")
    against_first = lambda name: 100 * F.exp(F.col(name) - F.first(name).over(start))
    return levels.select(*MONTH, "sales", against_first("level").alias("index_value"), against_first("mean").alias("unadjusted_index"))
