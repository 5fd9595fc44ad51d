"""Repeat sales: resale pairs, address histories and a repeat-sales price index.

An address is (paon, saon, street, postcode without white space, upper
case).  Pairs link each sale to the previous sale of its address without
holding any address in one task (see ``_linked_sales``).  The index is
a least-squares fit of log price changes on year effects per area (county
or region): Spark aggregates the pairs into each area's normal equations
(one entry per pair of years, so their size depends on the calendar, not on
the sales), and a small per-area solve runs in ``applyInPandas``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrace.functions.columns import parse_sale_date, postcode_key
from terrace.operators.geography import directory_by_key

ADDRESS = ["paon", "saon", "street", "postcode_key"]


def _non_blank(c: str):
    return F.col(c).isNotNull() & (F.trim(F.col(c)) != F.lit(""))


def addressed_sales(current_raw: DataFrame) -> DataFrame:
    """Priced sales with a usable address, keyed by address."""
    sales = current_raw.filter(
        F.col("price").isNotNull() & _non_blank("paon") & _non_blank("street") & _non_blank("postcode")
    )
    return sales.select(
        "paon", "saon", "street", postcode_key("postcode").alias("postcode_key"),
        "transaction_id", parse_sale_date("transfer_date").alias("sale_date"), "price", "county",
    )


# Identical copies are expanded in steps of at most this many, so that no row holds them all.
COPY_CHUNK = 100_000

_ROW = ADDRESS + ["sale_date", "transaction_id", "price", "county"]


def _linked_sales(sales: DataFrame) -> DataFrame:
    """Every distinct sale row with its copy count and the ``previous`` distinct row of its address.

    Sales are ordered by (sale date, id, price, county) within an address.
    Those of one address and day meet first and become one row, so the window
    over an address is bounded by the calendar, not by the sales, and sales are
    shuffled just twice.
    """
    distinct = sales.repartition(*ADDRESS, "sale_date").groupBy(*_ROW).agg(F.count(F.lit(1)).alias("copies"))
    sold = F.sort_array(F.collect_list(F.struct("transaction_id", "price", "county", "sale_date", "copies")))
    days = distinct.groupBy(*ADDRESS, "sale_date").agg(sold.alias("sale"))
    day_before = F.lag(F.element_at("sale", -1)).over(Window.partitionBy(*ADDRESS).orderBy("sale_date"))
    earlier_in_day = F.slice("sale", F.lit(1), F.size("sale") - 1)
    days = days.withColumn("previous", F.concat(F.array(day_before), earlier_in_day))
    links = days.select(*ADDRESS, F.explode(F.arrays_zip("sale", "previous")).alias("link"))
    return links.select(*ADDRESS, "link.sale.*", "link.previous")


def _with_copies(linked: DataFrame) -> DataFrame:
    """Each copy of a sale with the one before it: n copies give n - 1 pairs of a row with itself."""
    last_chunk = F.floor((F.col("copies") - 1) / F.lit(COPY_CHUNK))
    chunks = linked.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), last_chunk)))
    in_chunk = F.least(F.lit(COPY_CHUNK), F.col("copies") - F.col("_chunk") * F.lit(COPY_CHUNK))
    each = chunks.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), in_chunk)))
    first = (F.col("_chunk") == 0) & (F.col("_copy") == 1)
    before = {"first_transaction_id": "transaction_id", "first_date": "sale_date", "first_price_gbp": "price"}
    return each.select(*_ROW, *[F.when(first, F.col(f"previous.{c}")).otherwise(F.col(c)).alias(name) for name, c in before.items()])


def repeat_sales_pairs(current_raw: DataFrame, with_county: bool = False, with_postcode_key: bool = False) -> DataFrame:
    """Each resale paired with the previous sale of the same address, with the annualised change.

    ``with_county`` keeps the second sale's county and ``with_postcode_key``
    the address's normalised postcode, for grouping the pairs by area.
    """
    paired = _with_copies(_linked_sales(addressed_sales(current_raw))).select(
        "first_transaction_id",
        F.col("transaction_id").alias("second_transaction_id"),
        "first_date",
        F.col("sale_date").alias("second_date"),
        "first_price_gbp",
        F.col("price").alias("second_price_gbp"),
        F.col("county"),
        F.col("postcode_key"),
    ).filter(F.col("first_transaction_id").isNotNull() | F.col("first_date").isNotNull())
    days = F.datediff("second_date", "first_date")
    ratio = F.try_divide(F.col("second_price_gbp").cast("double"), F.col("first_price_gbp").cast("double"))
    out = paired.withColumns(
        {
            "days_held": days,
            "annual_growth": F.when(days != 0, F.pow(ratio, F.lit(365.25) / days) - F.lit(1.0)),
        }
    )
    cols = ["first_transaction_id", "second_transaction_id", "first_date", "second_date",
            "first_price_gbp", "second_price_gbp", "days_held", "annual_growth"]
    return out.select(*cols, *(["county"] if with_county else []), *(["postcode_key"] if with_postcode_key else []))


def address_sale_history(current_raw: DataFrame) -> DataFrame:
    """One row per address sold more than once, with its sales in date order."""
    sales = addressed_sales(current_raw)
    grouped = sales.groupBy(*ADDRESS).agg(
        F.sort_array(F.collect_list(F.struct("sale_date", "transaction_id", "price"))).alias("_s")
    ).filter(F.size("_s") >= 2)
    return grouped.select(
        *ADDRESS,
        F.size("_s").alias("sales"),
        F.col("_s.transaction_id").alias("transaction_ids"),
        F.col("_s.sale_date").alias("sale_dates"),
        F.col("_s.price").alias("prices_gbp"),
    )


def normal_equations(pairs: DataFrame, area: str = "county") -> DataFrame:
    """Per area, the least-squares normal equations of year effects as (area, i, j, a, c) entries.

    A pair from year y1 to y2 with log change r adds 1 to a[y1,y1] and
    a[y2,y2], -1 to a[y1,y2] and a[y2,y1], r to c[y2] and -r to c[y1].
    """
    p = pairs.filter(F.col(area).isNotNull()).select(
        F.col(area).alias("area"),
        F.year("first_date").alias("y1"),
        F.year("second_date").alias("y2"),
        F.log(F.col("second_price_gbp") / F.col("first_price_gbp")).alias("r"),
    ).filter((F.col("y1") != F.col("y2")) & F.col("r").isNotNull())
    entries = p.select(
        "area",
        F.explode(
            F.array(
                F.struct(F.col("y1").alias("i"), F.col("y1").alias("j"), F.lit(1.0).alias("a"), (-F.col("r")).alias("c")),
                F.struct(F.col("y2").alias("i"), F.col("y2").alias("j"), F.lit(1.0).alias("a"), F.col("r").alias("c")),
                F.struct(F.col("y1").alias("i"), F.col("y2").alias("j"), F.lit(-1.0).alias("a"), F.lit(0.0).alias("c")),
                F.struct(F.col("y2").alias("i"), F.col("y1").alias("j"), F.lit(-1.0).alias("a"), F.lit(0.0).alias("c")),
            )
        ).alias("e"),
    ).select("area", "e.*")
    return entries.groupBy("area", "i", "j").agg(F.sum("a").alias("a"), F.sum("c").alias("c"))


AREA_INDEX_SCHEMA = "area string, sale_year int, index_value double, pairs long"


def solve_area_index(eq: pd.DataFrame) -> pd.DataFrame:
    """Solve one area's normal equations with its earliest year as base (index 100).

    Years not linked to the base year by any chain of pairs are left out.
    """
    area = eq["area"].iloc[0]
    years = sorted(set(eq["i"]).union(eq["j"]))
    pos = {y: k for k, y in enumerate(years)}
    n = len(years)
    a = np.zeros((n, n))
    c = np.zeros(n)
    for i, j, av, cv in zip(eq["i"], eq["j"], eq["a"], eq["c"]):
        a[pos[i], pos[j]] += av
        if i == j:
            c[pos[i]] += cv
    base = 0
    seen, todo = {base}, [base]
    while todo:
        k = todo.pop()
        for m in np.nonzero(a[k] != 0)[0]:
            if m not in seen:
                seen.add(int(m))
                todo.append(int(m))
    connected = sorted(seen)
    free = [k for k in connected if k != base]
    b = np.zeros(n)
    if free:
        b[free] = np.linalg.solve(a[np.ix_(free, free)], c[free])
    return pd.DataFrame(
        {
            "area": area,
            "sale_year": [years[k] for k in connected],
            "index_value": [100.0 * float(np.exp(b[k])) for k in connected],
            "pairs": [int(round(a[k, k])) for k in connected],
        }
    )


def area_repeat_sales_index(pairs: DataFrame, area: str) -> DataFrame:
    """Yearly repeat-sales price index per value of ``area`` (base: the area's earliest pair year = 100)."""
    solved = normal_equations(pairs, area).groupBy("area").applyInPandas(solve_area_index, AREA_INDEX_SCHEMA)
    return solved.withColumnRenamed("area", area)


def repeat_sales_index(pairs_with_county: DataFrame) -> DataFrame:
    """Yearly repeat-sales price index per county (base: the county's earliest pair year = 100)."""
    return area_repeat_sales_index(pairs_with_county, "county")


def pairs_with_region(pairs_with_postcode_key: DataFrame, directory: DataFrame) -> DataFrame:
    """Tag each pair with the region of its address's postcode, as sale enrichment does.

    A postcode missing from the directory gives region 'Unknown'; a matched
    directory row gives its region as it is, so a NULL region leaves the pair
    out of the index.
    """
    regions = directory_by_key(directory).select(
        F.col("_key").alias("postcode_key"), F.lit(True).alias("_matched"), F.col("_dir_region").alias("_r")
    )
    joined = pairs_with_postcode_key.join(regions, "postcode_key", "left")
    region = F.when(F.col("_matched"), F.col("_r")).otherwise(F.lit("Unknown"))
    return joined.withColumn("region", region).drop("_matched", "_r")


def region_repeat_sales_index(pairs_with_postcode_key: DataFrame, directory: DataFrame) -> DataFrame:
    """Yearly repeat-sales price index per region, so regions compare on like-for-like resales."""
    return area_repeat_sales_index(pairs_with_region(pairs_with_postcode_key, directory), "region")
