"""Data checks over the staged, enriched and mart tables.

A check returns its violations as rows.  The report evaluates every
row-level rule of one table in a single aggregation (one ``count_if`` per
rule), so a table is scanned once however many rules it has; rules on
repeated values or keys need their own grouping.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.functions.columns import band_bounds_hold, postcode_district
from terrace.operators.id_split import shared_ids
from terrace.schema import (
    ACCEPTED_RAW_CODES,
    BUILD_STATUS_LABELS,
    LONDON_COUNTY,
    PPD_CATEGORY_LABELS,
    PRICE_BANDS,
    PROPERTY_TYPE_LABELS,
    RAW_COLUMNS,
    TENURE_LABELS,
)

# Generic checks: each returns the violating rows or values.


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    return df.filter(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    return df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("occurrences")).filter(
        F.col("occurrences") > 1
    )


def check_accepted_values(df: DataFrame, col: str, values: list) -> DataFrame:
    return df.filter(~F.col(col).isin(values)).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))


def check_column_range(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows breaking a bound; a NULL comparison passes."""
    return df.filter(~predicate)


def check_row_expression(df: DataFrame, predicate: Column) -> DataFrame:
    return df.filter(~predicate)


def check_scoped_expression(df: DataFrame, predicate: Column, where: Column) -> DataFrame:
    return df.filter(where & ~predicate)


def check_unique_combination(df: DataFrame, cols: list[str]) -> DataFrame:
    """Compound keys carried by several rows; NULLs group together."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)


def check_street_single_county(enriched: DataFrame) -> DataFrame:
    """Street and postcode-prefix pairs recorded in more than one county (a warning)."""
    sales = enriched.dropna(subset=["street", "postcode"]).withColumn(
        "postcode_district", postcode_district("postcode")
    )
    out = sales.groupBy("street", "postcode_district").agg(F.count_distinct("county").alias("county_count"))
    return out.filter(F.col("county_count") > 1)


# Specific reports.


def staged_not_null(staged: DataFrame, cols=("transaction_id", "sale_price_gbp", "sale_date")) -> DataFrame:
    """One row per required column with its NULL count and status, always one row per column."""
    counts = staged.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stacked = counts.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failures")) for c in cols])).alias("r")
    ).select("r.*")
    return with_status(stacked)


def with_status(df: DataFrame, failures: str = "failures") -> DataFrame:
    return df.withColumn("status", F.when(F.col(failures) == 0, F.lit("pass")).otherwise(F.lit("fail")))


def raw_accepted_codes(raw: DataFrame, accepted: dict[str, list[str]] = ACCEPTED_RAW_CODES) -> DataFrame:
    """Non-NULL raw code values outside their published list, per column and value (case-sensitive)."""
    pairs = raw.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in accepted])
        ).alias("p")
    ).select("p.*")
    rejected = F.lit(False)
    for c, values in accepted.items():
        rejected = rejected | ((F.col("column_name") == F.lit(c)) & ~F.col("value").isin(values))
    bad = pairs.filter(F.col("value").isNotNull() & rejected)
    return bad.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def _band_rule(label: str) -> Column:
    return ~((F.col("price_band") == F.lit(label)) & ~band_bounds_hold("price_band", "sale_price_gbp"))


BAND_RULE_NAMES = ["band_under_100k", "band_100k_250k", "band_250k_500k", "band_500k_1m", "band_over_1m"]


def transaction_rules() -> list[tuple[str, Column]]:
    """The fact-table rules as (name, predicate); a NULL predicate passes."""
    rules = [
        ("year_min", F.col("sale_year") >= 1995),
        ("year_max", F.col("sale_year") <= 2030),
        ("month_range", F.col("sale_month").between(1, 12)),
        ("price_positive", F.col("sale_price_gbp") > 0),
    ]
    rules += [(name, _band_rule(label)) for name, (label, _, _) in zip(BAND_RULE_NAMES, PRICE_BANDS)]
    rules += [
        ("london_flag", F.col("is_london") == (F.col("county") == F.lit(LONDON_COUNTY))),
        ("new_build_flag", F.col("is_new_build") == (F.col("build_status") == F.lit("New Build"))),
    ]
    return rules


def rule_failures(df: DataFrame, rules: list[tuple[str, Column]], name_col: str = "rule") -> DataFrame:
    """Count rows where each predicate is false, all rules in one aggregation."""
    counts = df.agg(*[F.count_if(~pred).alias(f"r{i}") for i, (_, pred) in enumerate(rules)])
    stacked = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(name).alias(name_col), F.col(f"r{i}").alias("failures")) for i, (name, _) in enumerate(rules)])
        ).alias("r")
    ).select("r.*")
    return with_status(stacked)


def check_transaction_rules(transactions: DataFrame) -> DataFrame:
    return rule_failures(transactions, transaction_rules())


def street_yearly_key_repeats(street_yearly: DataFrame) -> DataFrame:
    return check_unique_combination(street_yearly, ["sale_year", "street", "postcode_sector"])


def duplicate_records(raw: DataFrame) -> DataFrame:
    """Full 16-column rows delivered more than once, with their number of copies."""
    return raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


def change_record_audit(raw: DataFrame) -> DataFrame:
    """Per id with several raw records: its counts by status and of distinct full rows.

    Exact copies collapse map-side in the first grouping, which also yields
    the distinct-row count without a separate distinct aggregation.
    """
    distinct_rows = raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    status = F.col("record_status")

    def rows_with(cond):
        return F.sum(F.when(cond, F.col("_copies")).otherwise(F.lit(0))).cast("long")

    per_id = distinct_rows.groupBy("transaction_id").agg(
        F.sum("_copies").cast("long").alias("rows"),
        rows_with(status == F.lit("A")).alias("a_rows"),
        rows_with(status == F.lit("C")).alias("c_rows"),
        rows_with(status == F.lit("D")).alias("d_rows"),
        rows_with(status.isNull()).alias("null_status_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    return per_id.filter(F.col("rows") > 1)


# The full rule set, evaluated per table.


@dataclass
class Rule:
    check: str
    predicate: Column | None = None
    severity: str = "error"


def _not_null(cols):
    return [Rule(f"not_null:{c}", F.col(c).isNotNull()) for c in cols]


def _accepted(col, values):
    return Rule(f"accepted_values:{col}", F.col(col).isin(values))


def _band_scoped():
    return [
        Rule(f"band_bounds:{label}", ~((F.col("price_band") == F.lit(label)) & ~band_bounds_hold("price_band", "sale_price_gbp")))
        for label, _, _ in PRICE_BANDS
    ]


BAND_LABELS = [label for label, _, _ in PRICE_BANDS]


def row_rules() -> dict[str, list[Rule]]:
    """Row-level rules per table: not-null, accepted values, ranges and expressions."""
    labels_pt = list(PROPERTY_TYPE_LABELS.values())
    labels_bs = list(BUILD_STATUS_LABELS.values())
    labels_te = list(TENURE_LABELS.values())
    labels_ppd = list(PPD_CATEGORY_LABELS.values())
    premium_sides = [
        "new_build_avg_price_gbp", "established_avg_price_gbp", "new_build_median_price_gbp",
        "established_median_price_gbp", "new_build_count", "established_count",
    ]
    premiums = ["avg_premium_gbp", "avg_premium_pct", "median_premium_gbp"]
    return {
        "staged_sales": [
            *_not_null(["transaction_id", "sale_price_gbp", "sale_date"]),
            _accepted("property_type", labels_pt),
            _accepted("build_status", labels_bs),
            _accepted("tenure", labels_te),
        ],
        "enriched_sales": [
            *_not_null(["transaction_id", "sale_price_gbp", "price_band"]),
            _accepted("price_band", BAND_LABELS),
        ],
        "transactions": [
            *_not_null([
                "transaction_id", "sale_date", "sale_year", "sale_month", "sale_price_gbp", "price_band",
                "property_type", "build_status", "tenure", "ppd_category", "is_london", "is_new_build",
                "is_leasehold", "region",
            ]),
            _accepted("price_band", BAND_LABELS),
            _accepted("property_type", labels_pt),
            _accepted("build_status", labels_bs),
            _accepted("tenure", labels_te),
            _accepted("ppd_category", labels_ppd),
            Rule("range:sale_year>=1995", F.col("sale_year") >= 1995),
            Rule("range:sale_year<=2030", F.col("sale_year") <= 2030),
            Rule("range:sale_month_1_12", F.col("sale_month").between(1, 12)),
            Rule("range:sale_price_gbp>0", F.col("sale_price_gbp") > 0),
            *_band_scoped(),
            Rule("expression:is_london", F.col("is_london") == (F.col("county") == F.lit(LONDON_COUNTY))),
            Rule("expression:is_new_build", F.col("is_new_build") == (F.col("build_status") == F.lit("New Build"))),
            Rule("expression:is_leasehold", F.col("is_leasehold") == (F.col("tenure") == F.lit("Leasehold"))),
        ],
        "price_trends": [
            *_not_null(["sale_year", "street", "county", "avg_sale_price_gbp_filled"]),
            Rule("range:sale_year>=1995", F.col("sale_year") >= 1995),
            Rule("range:avg_sale_price_gbp_filled>0", F.col("avg_sale_price_gbp_filled") > 0),
            Rule("range:yoy_avg_price_change_pct", F.col("yoy_avg_price_change_pct").between(-100, 500)),
        ],
        "street_yearly_prices": [
            *_not_null([
                "sale_year", "street", "postcode_sector", "transaction_count",
                "avg_sale_price_gbp_filled", "median_sale_price_gbp_filled",
            ]),
            Rule("range:sale_year>=1995", F.col("sale_year") >= 1995),
            Rule("range:transaction_count>=0", F.col("transaction_count") >= 0),
            Rule("range:avg_sale_price_gbp_filled>0", F.col("avg_sale_price_gbp_filled") > 0),
            Rule("range:median_sale_price_gbp_filled>0", F.col("median_sale_price_gbp_filled") > 0),
            Rule(
                "expression:filled_mean_equals_mean",
                ~(F.col("transaction_count") > 0)
                | (F.abs(F.col("avg_sale_price_gbp_filled") - F.round(F.col("avg_sale_price_gbp"), 10)) <= 1e-6),
            ),
            Rule("expression:gap_mean_is_null", ~(F.col("transaction_count") == 0) | F.col("avg_sale_price_gbp").isNull()),
        ],
        "newbuild_premium": [
            *_not_null(["sale_year", "street", "county", "property_type", *premium_sides, *premiums]),
            _accepted("property_type", labels_pt),
            Rule("range:sale_year>=1995", F.col("sale_year") >= 1995),
            *[Rule(f"range:{c}>0", F.col(c) > 0) for c in premium_sides],
            Rule("range:avg_premium_pct", F.col("avg_premium_pct").between(-80, 300)),
            Rule(
                "expression:avg_premium_gbp",
                F.abs(F.col("avg_premium_gbp") - (F.col("new_build_avg_price_gbp") - F.col("established_avg_price_gbp"))) <= 1,
            ),
            Rule(
                "expression:median_premium_gbp",
                F.abs(F.col("median_premium_gbp") - (F.col("new_build_median_price_gbp") - F.col("established_median_price_gbp"))) <= 1,
            ),
            Rule(
                "expression:avg_premium_pct",
                F.abs(
                    F.col("avg_premium_pct")
                    - F.round(F.try_divide(F.col("new_build_avg_price_gbp") - F.col("established_avg_price_gbp"),
                                           F.col("established_avg_price_gbp")) * 100 * 100, 0) / 100
                ) <= 0.01,
            ),
        ],
    }


KEY_RULES = {
    "staged_sales": [["transaction_id"]],
    "enriched_sales": [["transaction_id"]],
    "transactions": [["transaction_id"]],
    "price_trends": [["sale_year", "street", "postcode_sector", "county"]],
    "street_yearly_prices": [["sale_year", "street", "postcode_sector"]],
    "newbuild_premium": [["sale_year", "street", "postcode_sector", "county", "property_type"]],
}


def _row_report(name: str, df: DataFrame, rules: list[Rule]) -> DataFrame:
    counts = df.agg(*[F.count_if(~r.predicate).alias(f"r{i}") for i, r in enumerate(rules)])
    stacked = counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("model"), F.lit(r.check).alias("check"),
                        F.lit(r.severity).alias("severity"), F.col(f"r{i}").alias("failures"),
                    )
                    for i, r in enumerate(rules)
                ]
            )
        ).alias("r")
    )
    return stacked.select("r.*")


def _key_report(name: str, df: DataFrame, keys: list[str], severity: str = "error") -> DataFrame:
    """Number of key values carried by more than one row (NULL single keys are ignored)."""
    src = shared_ids(df.filter(F.col(keys[0]).isNotNull()).select(*keys), keys[0]) if len(keys) == 1 else df
    repeats = src.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    label = "unique:" + ",".join(keys) if len(keys) == 1 else "unique_combination:" + ",".join(keys)
    return repeats.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(name).alias("model"), F.lit(label).alias("check"), F.lit(severity).alias("severity"), "failures"
    )


def quality_report(tables: dict[str, DataFrame], street_single_county: DataFrame | None = None) -> DataFrame:
    """Evaluate every declared rule over the given tables.

    ``tables`` maps a table name (staged_sales, enriched_sales, transactions,
    street_yearly_prices, price_trends, newbuild_premium) to its rows.
    Returns ``model, check, severity, failures, status``; status is 'pass',
    'fail', or 'warn' for a failing warning.  Nothing raises.
    """
    parts = []
    rules = row_rules()
    for name, df in tables.items():
        if name in rules:
            parts.append(_row_report(name, df, rules[name]))
        for keys in KEY_RULES.get(name, []):
            parts.append(_key_report(name, df, keys))
    if street_single_county is not None:
        parts.append(
            street_single_county.agg(F.count(F.lit(1)).alias("failures")).select(
                F.lit("enriched_sales").alias("model"), F.lit("street_postcode_single_county").alias("check"),
                F.lit("warn").alias("severity"), "failures",
            )
        )
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    status = (
        F.when(F.col("failures") == 0, F.lit("pass"))
        .when(F.col("severity") == F.lit("warn"), F.lit("warn"))
        .otherwise(F.lit("fail"))
    )
    return report.withColumn("status", status)
