"""Market analyses over enriched sales: area comparisons, growth, mixes,
rankings, rolling windows, outliers and sketches.

Aggregations reduce the sales map-side first; windows then run over the
aggregated rows (one per area and period), never over raw sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrace.functions import columns as C
from terrace.operators.aggregates import approx_median
from terrace.schema import FLAT_LABEL, HOUSE_LABELS

PRICE = "sale_price_gbp"


def _priced(df: DataFrame, *required: str) -> DataFrame:
    return df.dropna(subset=[*required, PRICE])


def approx_district_medians(enriched: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact yearly sale count and sketch median per district (rank error about n / accuracy)."""
    return _priced(enriched, "district").groupBy("district", "sale_year").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        approx_median(PRICE, accuracy).alias("median_price_gbp"),
    )


def approx_price_deciles(enriched: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact yearly count and nine sketch deciles per county."""
    fractions = [round(0.1 * i, 1) for i in range(1, 10)]
    return _priced(enriched, "county").groupBy("county", "sale_year").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.percentile_approx(PRICE, fractions, accuracy).cast("array<bigint>").alias("deciles"),
    )


def approx_distinct_streets(enriched: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact yearly count and a HyperLogLog++ estimate of distinct (street, town) per county."""
    sales = enriched.dropna(subset=["street", "county"])
    return sales.groupBy("county", "sale_year").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.approx_count_distinct(F.struct("street", "town_city"), rsd).alias("distinct_streets"),
    )


def newbuild_premium_district(enriched: DataFrame) -> DataFrame:
    """Yearly new-build premium per district and property type, unrounded."""
    sales = _priced(enriched, "district", "property_type").filter(
        (F.col("tenure") == F.lit("Leasehold"))
        | ((F.col("tenure") == F.lit("Freehold")) & (F.col("property_type") != F.lit(FLAT_LABEL)))
    )
    new = F.col("build_status") == F.lit("New Build")
    est = F.col("build_status") == F.lit("Established")
    out = sales.groupBy("district", "sale_year", "property_type").agg(
        F.count_if(new).alias("new_build_count"),
        F.count_if(est).alias("established_count"),
        F.avg(F.when(new, F.col(PRICE))).alias("new_build_avg_price_gbp"),
        F.avg(F.when(est, F.col(PRICE))).alias("established_avg_price_gbp"),
    )
    out = out.filter((F.col("new_build_count") > 0) & (F.col("established_count") > 0))
    return out.withColumn(
        "avg_premium_pct", C.percent_change(F.col("new_build_avg_price_gbp"), F.col("established_avg_price_gbp"))
    )


def london_vs_rest(enriched: DataFrame) -> DataFrame:
    """Yearly count, mean and lower median per capital district and per other county, with subtotals.

    Both levels come from one grouping-sets aggregation, so the sales are
    scanned and shuffled once.
    """
    sales = enriched.filter(F.col("is_london").isNotNull()).select(
        "sale_year", "is_london", PRICE,
        F.when(F.col("is_london"), F.col("district")).otherwise(F.col("county")).alias("area"),
    )
    agg = sales.groupingSets(
        [["sale_year", "is_london", "area"], ["sale_year", "is_london"]], "sale_year", "is_london", "area"
    ).agg(
        F.grouping("area").alias("_total"),
        F.count(F.lit(1)).alias("transaction_count"),
        F.avg(PRICE).alias("avg_price_gbp"),
        C.lower_median(PRICE).alias("median_price_gbp"),
    )
    return agg.select(
        "sale_year", "is_london",
        F.when(F.col("_total") == 1, F.lit("total")).otherwise(F.lit("area")).alias("row_type"),
        "area", "transaction_count", "avg_price_gbp", "median_price_gbp",
    )


def _with_previous_year(df: DataFrame, keys: list[str], cols: dict[str, str], year: str = "sale_year") -> DataFrame:
    """Attach each column's value from the same keys in calendar year ``year - 1`` (NULL if that row is absent)."""
    w = Window.partitionBy(*keys).orderBy(year)
    prev_year = F.lag(year).over(w)
    return df.withColumns(
        {out: F.when(prev_year == F.col(year) - 1, F.lag(src).over(w)) for src, out in cols.items()}
    )


def area_growth(enriched: DataFrame, level: str) -> DataFrame:
    """Year-on-year change in mean price per area (``district`` or ``county``), unrounded."""
    yearly = _priced(enriched, level).groupBy(level, "sale_year").agg(
        F.count(F.lit(1)).alias("transaction_count"), F.avg(PRICE).alias("avg_price_gbp")
    )
    out = _with_previous_year(yearly, [level], {"avg_price_gbp": "prev_avg_price_gbp"})
    return out.withColumn("growth_pct", C.percent_change(F.col("avg_price_gbp"), F.col("prev_avg_price_gbp")))


def high_return_districts(enriched: DataFrame, k: int = 10, min_sales: int = 20) -> DataFrame:
    """Top ``k`` districts by compound annual growth of mean price between the first and last year.

    Also counts the years a district's mean rose faster than the national
    mean.  National figures are one row per year, so they are broadcast.
    The final ranking is a distributed top-k (``orderBy().limit()``), not a
    global sort.
    """
    sales = _priced(enriched, "district")
    district_year = sales.groupBy("district", "sale_year").agg(
        F.count(F.lit(1)).alias("n"), F.avg(PRICE).alias("mean")
    )
    national = sales.groupBy("sale_year").agg(F.avg(PRICE).alias("nat_mean"))
    national = national.select(
        "sale_year", "nat_mean",
        F.lag("nat_mean").over(Window.orderBy("sale_year")).alias("nat_prev"),
        F.lag("sale_year").over(Window.orderBy("sale_year")).alias("nat_prev_year"),
        F.min("sale_year").over(Window.partitionBy()).alias("y0"),
        F.max("sale_year").over(Window.partitionBy()).alias("y1"),
    )
    dy = _with_previous_year(district_year, ["district"], {"mean": "prev_mean"})
    dy = dy.join(F.broadcast(national), "sale_year")
    beats = (
        F.col("prev_mean").isNotNull()
        & (F.col("nat_prev_year") == F.col("sale_year") - 1)
        & (F.col("mean") / F.col("prev_mean") > F.col("nat_mean") / F.col("nat_prev"))
    )
    per_district = dy.groupBy("district").agg(
        F.max(F.when(F.col("sale_year") == F.col("y0"), F.col("n"))).alias("n0"),
        F.max(F.when(F.col("sale_year") == F.col("y1"), F.col("n"))).alias("n1"),
        F.max(F.when(F.col("sale_year") == F.col("y0"), F.col("mean"))).alias("avg_price_first_year"),
        F.max(F.when(F.col("sale_year") == F.col("y1"), F.col("mean"))).alias("avg_price_last_year"),
        F.max(F.col("y1") - F.col("y0")).alias("span"),
        F.count_if(beats).cast("int").alias("years_beating_national"),
    )
    eligible = per_district.filter((F.col("n0") >= min_sales) & (F.col("n1") >= min_sales) & (F.col("span") > 0))
    eligible = eligible.withColumn(
        "cagr",
        F.pow(F.col("avg_price_last_year") / F.col("avg_price_first_year"), F.lit(1.0) / F.col("span")) - F.lit(1.0),
    )
    top = eligible.orderBy(F.col("cagr").desc(), F.col("district").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("cagr").desc(), F.col("district").asc())).cast("int")
    )
    return ranked.select("rank", "district", "avg_price_first_year", "avg_price_last_year", "cagr", "years_beating_national")


def event_windows(events: DataFrame, last_sale_date) -> DataFrame:
    """Each event's 'during' and 'before' date ranges, one row per range and month they touch.

    An open end becomes the day after ``last_sale_date``.  Splitting the
    ranges by calendar month turns the date-range join with sales into an
    equi-join on the month plus a date filter.
    """
    end = F.coalesce(F.col("end_date"), F.date_add(F.lit(last_sale_date), 1))
    ev = events.select(
        "event", "scope", F.col("start_date").alias("_start"), end.alias("_end"),
        F.datediff(end, F.col("start_date")).alias("days"),
    )
    during = ev.select("event", "scope", "days", F.lit("during").alias("_window"),
                       F.col("_start").alias("_from"), F.col("_end").alias("_to"))
    before = ev.select("event", "scope", "days", F.lit("before").alias("_window"),
                       F.date_sub(F.col("_start"), F.col("days")).alias("_from"), F.col("_start").alias("_to"))
    ranges = during.unionByName(before).filter(F.col("_to") > F.col("_from"))
    months = F.sequence(F.trunc("_from", "month"), F.trunc(F.date_sub("_to", 1), "month"), F.expr("INTERVAL 1 MONTH"))
    return ranges.withColumn("_month", F.explode(months))


def event_impact(geo_sales: DataFrame, events: DataFrame, last_sale_date) -> DataFrame:
    """Sale volume and mean price per county during each event against the equally long period before it."""
    windows = event_windows(events, last_sale_date)
    sales = geo_sales.select("sale_date", "county", "region", PRICE).withColumn("_month", F.trunc("sale_date", "month"))
    hit = sales.join(windows, "_month").filter(
        (F.col("sale_date") >= F.col("_from"))
        & (F.col("sale_date") < F.col("_to"))
        & ((F.col("scope") == F.lit("national")) | (F.col("region") == F.col("scope")))
    )
    during = F.col("_window") == F.lit("during")
    before = F.col("_window") == F.lit("before")
    out = hit.groupBy("event", "county").agg(
        F.first("days").cast("int").alias("days"),
        F.count_if(during).alias("sales_during"),
        F.count_if(before).alias("sales_before"),
        F.avg(F.when(during, F.col(PRICE))).alias("avg_price_during"),
        F.avg(F.when(before, F.col(PRICE))).alias("avg_price_before"),
    )
    return out.withColumns(
        {
            "volume_change_pct": C.percent_change(F.col("sales_during").cast("double"), F.col("sales_before").cast("double")),
            "price_change_pct": C.percent_change(F.col("avg_price_during"), F.col("avg_price_before")),
        }
    )


def flats_vs_houses(enriched: DataFrame) -> DataFrame:
    """Yearly mean price growth of flats beside houses in each district."""
    flat = F.col("property_type") == F.lit(FLAT_LABEL)
    house = F.col("property_type").isin(HOUSE_LABELS)
    sales = _priced(enriched, "district").filter(flat | house)
    yearly = sales.groupBy("district", "sale_year").agg(
        F.count_if(flat).alias("flat_count"),
        F.avg(F.when(flat, F.col(PRICE))).alias("flat_avg_price_gbp"),
        F.count_if(house).alias("house_count"),
        F.avg(F.when(house, F.col(PRICE))).alias("house_avg_price_gbp"),
    )
    out = _with_previous_year(
        yearly, ["district"], {"flat_avg_price_gbp": "_flat_prev", "house_avg_price_gbp": "_house_prev"}
    )
    out = out.withColumns(
        {
            "flat_growth_pct": C.percent_change(F.col("flat_avg_price_gbp"), F.col("_flat_prev")),
            "house_growth_pct": C.percent_change(F.col("house_avg_price_gbp"), F.col("_house_prev")),
        }
    )
    out = out.withColumn("growth_gap_pct", F.col("flat_growth_pct") - F.col("house_growth_pct"))
    return out.select(
        "district", "sale_year", "flat_count", "flat_avg_price_gbp", "flat_growth_pct",
        "house_count", "house_avg_price_gbp", "house_growth_pct", "growth_gap_pct",
    )


def district_yearly_price_stats(enriched: DataFrame) -> DataFrame:
    """Yearly count, mean, lower median, min, max and new-build share per county and district."""
    return enriched.groupBy("county", "district", "sale_year").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.avg(PRICE).alias("avg_price_gbp"),
        C.lower_median(PRICE).alias("median_price_gbp"),
        F.min(PRICE).alias("min_price_gbp"),
        F.max(PRICE).alias("max_price_gbp"),
        (F.count_if(F.col("is_new_build")) / F.count(F.lit(1))).alias("new_build_share"),
    )


def affordability_by_district(enriched: DataFrame) -> DataFrame:
    """Entry-level prices per district and year: lower quartile against the lower median.

    Both quantiles are discrete (an actual sale price).  The growth of each
    is taken against the district's previous calendar year, and
    ``entry_pressure`` is true when the lower quartile rose faster than the
    median, i.e. the cheapest homes became less affordable relative to the
    typical one.  One aggregate with a map-side partial phase, then one
    window over the yearly rows of each district.
    """
    yearly = _priced(enriched, "district").groupBy("district", "sale_year").agg(
        F.count(F.lit(1)).alias("priced_sales"),
        C.lower_quantile(PRICE, 0.25).alias("lower_quartile_price_gbp"),
        C.lower_median(PRICE).alias("median_price_gbp"),
    )
    out = _with_previous_year(
        yearly, ["district"], {"lower_quartile_price_gbp": "_prev_lq", "median_price_gbp": "_prev_median"}
    )
    lq_growth = C.percent_change(F.col("lower_quartile_price_gbp"), F.col("_prev_lq"))
    median_growth = C.percent_change(F.col("median_price_gbp"), F.col("_prev_median"))
    return out.select(
        "district", "sale_year", "priced_sales", "lower_quartile_price_gbp", "median_price_gbp",
        F.try_divide(F.col("lower_quartile_price_gbp").cast("double"), F.col("median_price_gbp")).alias(
            "lower_quartile_to_median"
        ),
        lq_growth.alias("lower_quartile_growth_pct"),
        median_growth.alias("median_growth_pct"),
        (lq_growth > median_growth).alias("entry_pressure"),
    )


MIX_CELL = ["property_type", "build_status"]


def district_mix_adjusted_index(enriched: DataFrame) -> DataFrame:
    """Monthly mix-adjusted price index per district, against its first month (= 100).

    Sales are stratified into cells of property type and build status.  Each
    month's level is the weighted mean, over the cells sold that month, of how
    far a cell's mean log price lies from the cell's own mean over all months.
    Prices that don't change give 100 in every month, whichever cells are sold.
    The weights are the district's shares of sales per cell over all months.
    ``raw_index`` is the plain geometric mean on the same base, for comparison.

    The work is one aggregate to district x month x cell rows (map-side
    partial) and one shuffle of those rows by district; the cell weights,
    the monthly levels and the base month are then found inside each
    district's rows, whose number is bounded by the calendar and the cells.
    """
    sales = _priced(enriched, "district", *MIX_CELL).filter(F.col(PRICE) > 0)
    month_keys = ["district", "sale_year", "sale_month"]
    cells = sales.groupBy(*month_keys, *MIX_CELL).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.ln(PRICE)).alias("_log_sum")
    )
    cell, district = Window.partitionBy("district", *MIX_CELL), Window.partitionBy("district")
    weighted = cells.withColumns({
        "_w": F.sum("_n").over(cell) / F.sum("_n").over(district),
        "_change": F.col("_log_sum") / F.col("_n") - F.sum("_log_sum").over(cell) / F.sum("_n").over(cell),
        "_level": F.sum("_log_sum").over(district) / F.sum("_n").over(district),
    })
    monthly = weighted.groupBy(*month_keys).agg(
        F.sum("_n").alias("sales"),
        F.count(F.lit(1)).alias("cells"),
        (F.sum("_log_sum") / F.sum("_n")).alias("_raw"),
        (F.first("_level") + F.sum(F.col("_w") * F.col("_change")) / F.sum("_w")).alias("_adj"),
    )
    w = Window.partitionBy("district").orderBy("sale_year", "sale_month")
    base = {c: F.first(c).over(w) for c in ["_raw", "_adj"]}
    return monthly.select(
        *month_keys, "sales", "cells",
        F.exp("_raw").alias("geo_mean_price_gbp"),
        F.exp("_adj").alias("mix_adjusted_price_gbp"),
        (F.exp(F.col("_adj") - base["_adj"]) * F.lit(100.0)).alias("mix_adjusted_index"),
        (F.exp(F.col("_raw") - base["_raw"]) * F.lit(100.0)).alias("raw_index"),
    )


def _share(df: DataFrame, keys: list[str], count: str = "sales") -> DataFrame:
    """Each row's share of its group's total (a window over aggregated rows)."""
    return df.withColumn("share", F.col(count) / F.sum(count).over(Window.partitionBy(*keys)))


def price_band_distribution(enriched: DataFrame) -> DataFrame:
    """Share of each year's sales per county in each price band."""
    counts = enriched.groupBy("sale_year", "county", "price_band").agg(F.count(F.lit(1)).alias("sales"))
    return _share(counts, ["sale_year", "county"])


def property_type_mix(enriched: DataFrame) -> DataFrame:
    """Yearly property type mix per district with each type's mean price."""
    counts = enriched.groupBy("district", "sale_year", "property_type").agg(
        F.count(F.lit(1)).alias("sales"), F.avg(PRICE).alias("avg_price_gbp")
    )
    return _share(counts, ["district", "sale_year"]).select(
        "district", "sale_year", "property_type", "sales", "share", "avg_price_gbp"
    )


def region_yearly_prices(geo_sales: DataFrame) -> DataFrame:
    """Yearly count, mean and lower median per region."""
    return geo_sales.groupBy("region", "sale_year").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.avg(PRICE).alias("avg_price_gbp"),
        C.lower_median(PRICE).alias("median_price_gbp"),
    )


def top_streets_by_volume(enriched: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` busiest (street, town) pairs of each county across all years.

    ``row_number() <= k`` lets Spark cut each county to k rows inside every
    task before the shuffle (window group limit).
    """
    counts = enriched.dropna(subset=["street", "county"]).groupBy("county", "street", "town_city").agg(
        F.count(F.lit(1)).alias("sales"), F.avg(PRICE).alias("avg_price_gbp")
    )
    w = Window.partitionBy("county").orderBy(
        F.col("sales").desc(), F.col("street").asc(), F.col("town_city").asc_nulls_first()
    )
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("county", "rank", "street", "town_city", "sales", "avg_price_gbp")


def district_growth_ranking(growth: DataFrame) -> DataFrame:
    """Rank districts each year by growth, ties sharing a rank (1, 1, 3)."""
    ranked = growth.filter(F.col("growth_pct").isNotNull())
    w = Window.partitionBy("sale_year")
    return ranked.select(
        "sale_year", "district", "growth_pct",
        F.rank().over(w.orderBy(F.col("growth_pct").desc())).cast("int").alias("growth_rank"),
        F.count(F.lit(1)).over(w).alias("ranked_districts"),
    )


def rolling_12m_district_prices(enriched: DataFrame) -> DataFrame:
    """Trailing twelve-month count and mean price per district, for each month it has sales.

    Monthly sums are aggregated first; the twelve-month frame is a RANGE
    frame over a month number, so months without sales still count as
    calendar months.
    """
    monthly = enriched.filter(F.col("district").isNotNull()).groupBy("district", "sale_year", "sale_month").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(PRICE).alias("_sum"), F.count(PRICE).alias("_priced")
    )
    monthly = monthly.withColumn("_m", F.col("sale_year") * 12 + F.col("sale_month"))
    w = Window.partitionBy("district").orderBy("_m").rangeBetween(-11, 0)
    return monthly.select(
        "district", "sale_year", "sale_month",
        F.sum("_n").over(w).alias("sales_12m"),
        F.try_divide(F.sum("_sum").over(w).cast("double"), F.sum("_priced").over(w)).alias("avg_price_12m"),
    )


def price_outliers(enriched: DataFrame, min_group: int = 10, factor: int = 5) -> DataFrame:
    """Sales priced above ``factor`` times or below 1/``factor`` of their group's lower median.

    Groups are (district, year, property type) with at least ``min_group``
    priced sales.  The medians are one row per group and are joined back on
    the group keys; a hot group is split by adaptive skew-join handling.
    """
    keys = ["district", "sale_year", "property_type"]
    sales = _priced(enriched, "district", "property_type")
    groups = sales.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), C.lower_median(PRICE).alias("group_median")
    ).filter(F.col("_n") >= min_group)
    price, median = F.col(PRICE), F.col("group_median")
    flagged = sales.join(groups, keys).filter(
        (price > median * F.lit(factor)) | (price * F.lit(factor) < median)
    )
    return flagged.select(
        "transaction_id", "district", "sale_year", "property_type", PRICE, "group_median",
        (price / median).alias("ratio"),
    )


def seasonality_index(enriched: DataFrame) -> DataFrame:
    """Monthly volume against the average month of the same year."""
    monthly = enriched.groupBy("sale_year", "sale_month").agg(F.count(F.lit(1)).alias("sales"))
    year_total = F.sum("sales").over(Window.partitionBy("sale_year"))
    return monthly.select(
        "sale_year", "sale_month", "sales",
        (F.col("sales") / year_total).alias("year_share"),
        (F.col("sales") / (year_total / F.lit(12.0))).alias("volume_index"),
    )


def price_heat_grid(geo_sales: DataFrame, cell: float = 0.1) -> DataFrame:
    """Yearly count and mean price per latitude/longitude cell named by its south-west corner."""
    per = round(1 / cell)
    located = geo_sales.dropna(subset=["latitude", "longitude"]).select(
        (F.floor(F.col("latitude") * per) / per).alias("cell_lat"),
        (F.floor(F.col("longitude") * per) / per).alias("cell_lon"),
        "sale_year", PRICE,
    )
    return located.groupBy("cell_lat", "cell_lon", "sale_year").agg(
        F.count(F.lit(1)).alias("sales"), F.avg(PRICE).alias("avg_price_gbp")
    )


def street_spelling_variants(enriched: DataFrame) -> DataFrame:
    """Street names that differ only in case or white space within one town and district."""
    sales = enriched.filter(F.col("street").isNotNull()).withColumn(
        "normalised", F.upper(F.trim(F.regexp_replace("street", r"\s+", " ")))
    )
    grouped = sales.groupBy("normalised", "town_city", "district").agg(
        F.sort_array(F.collect_set("street")).alias("variants"), F.count(F.lit(1)).alias("sales")
    )
    return grouped.filter(F.size("variants") > 1)


def postcode_sector_yearly_prices(enriched: DataFrame) -> DataFrame:
    """Yearly count, price statistics and distinct streets per postcode sector."""
    sales = enriched.withColumn("postcode_sector", C.postcode_sector("postcode")).filter(
        F.col("postcode_sector").isNotNull()
    )
    return sales.groupBy("postcode_sector", "sale_year").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.avg(PRICE).alias("avg_sale_price_gbp"),
        C.lower_median(PRICE).alias("median_sale_price_gbp"),
        F.min(PRICE).alias("min_sale_price_gbp"),
        F.max(PRICE).alias("max_sale_price_gbp"),
        F.count_distinct("street").alias("street_count"),
    )
