"""Hand-worked cases on small rows built here, with odd values on purpose.

All sale records below are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from terrace.functions import columns as C
from terrace.operators.cleaning import enrich_sales, stage_sales
from terrace.plans import quality as Q
from terrace.plans.quality import check_street_single_county
from terrace.schema import RAW_COLUMNS, RAW_SCHEMA

DEFAULTS = dict(
    price=200000, transfer_date="2020-06-15 00:00", postcode="AB1 2CD", property_type="T", old_new="N",
    duration="F", paon="1", saon="", street="ASH ROAD", locality="", town="T1", district="NORTH",
    county="KENT", ppd_category="A", record_status="A",
)


def raw(spark, rows):
    full = []
    for i, r in enumerate(rows):
        values = {**DEFAULTS, "transaction_id": f"id{i}", **r}
        full.append(tuple(values[c] for c in RAW_COLUMNS))
    return spark.createDataFrame(full, RAW_SCHEMA)


def test_staging_keeps_a_and_c_and_decodes(spark):
    df = raw(spark, [
        {"record_status": "A"}, {"record_status": "C"}, {"record_status": "D"}, {"record_status": None},
        {"ppd_category": "B"}, {"property_type": "X"}, {"property_type": "d"}, {"duration": "U"},
        {"street": ""}, {"street": " "}, {"postcode": ""}, {"transfer_date": "2020-02-29 00:00"},
    ])
    out = stage_sales(df).collect()
    assert len(out) == 10
    by_id = {r.transaction_id: r for r in out}
    assert by_id["id4"].ppd_category == "Additional"
    assert by_id["id5"].property_type is None and by_id["id6"].property_type is None
    assert by_id["id7"].tenure is None
    assert by_id["id8"].street is None and by_id["id9"].street == " " and by_id["id10"].postcode == ""
    assert (by_id["id11"].sale_year, by_id["id11"].sale_month) == (2020, 2)


def test_one_id_with_a_c_and_d_keeps_two_rows(spark):
    df = spark.createDataFrame([tuple({**DEFAULTS, "transaction_id": "x", "record_status": s}[c] for c in RAW_COLUMNS) for s in "ACD"], RAW_SCHEMA)
    assert stage_sales(df).count() == 2


def test_unreadable_date_fails_the_job(spark):
    with pytest.raises(Exception):
        stage_sales(raw(spark, [{"transfer_date": "2020-13-45 00:00"}])).collect()


@pytest.mark.parametrize("price,band", [
    (0, "Under £100k"), (99999, "Under £100k"), (100000, "£100k–£250k"), (249999, "£100k–£250k"),
    (250000, "£250k–£500k"), (499999, "£250k–£500k"), (500000, "£500k–£1m"), (999999, "£500k–£1m"),
    (1000000, "Over £1m"), (None, "Over £1m"),
])
def test_price_bands(spark, price, band):
    row = enrich_sales(stage_sales(raw(spark, [{"price": price}]))).first()
    assert row.price_band == band


def test_london_flag(spark):
    rows = enrich_sales(stage_sales(raw(spark, [
        {"county": "GREATER LONDON"}, {"county": "Greater London"}, {"county": ""},
    ]))).orderBy("transaction_id").collect()
    assert [r.is_london for r in rows] == [True, False, None]


@pytest.mark.parametrize("postcode,sector,has,reason,district", [
    ("SW1A 1AA", "SW1A 1", True, None, "SW1"),
    (" N1 1AA ", "N1 1", True, None, " N1"),
    ("E14", "E", True, None, "E14"),
    ("N1", None, False, "too_short", "N1"),
    (" N1 ", None, False, None, " N1"),
    ("", None, False, "empty_string", ""),
    ("   ", None, False, "empty_string", "   "),
    (None, None, False, "null", None),
])
def test_postcode_parts(spark, postcode, sector, has, reason, district):
    df = spark.createDataFrame([(postcode,)], "postcode string")
    r = df.select(
        C.postcode_sector("postcode").alias("s"), C.has_postcode("postcode").alias("h"),
        C.postcode_missing_reason("postcode").alias("r"), C.postcode_district("postcode").alias("d"),
    ).first()
    assert (r.s, r.h, r.r, r.d) == (sector, has, reason, district)


def _series(spark):
    return enrich_sales(stage_sales(raw(spark, [
        {"street": "ASH ROAD", "price": 100000, "transfer_date": "2018-03-01 00:00"},
        {"street": "ASH ROAD", "price": 200000, "transfer_date": "2018-07-01 00:00"},
        {"street": "ASH ROAD", "price": 180000, "transfer_date": "2020-05-01 00:00"},
        {"street": "ELM ROAD", "price": 300000, "transfer_date": "2019-05-01 00:00"},
        {"street": "ELM ROAD", "price": 330000, "transfer_date": "2022-05-01 00:00"},
    ])))


def _two_towns(spark):
    return enrich_sales(stage_sales(raw(spark, [
        {"town": "T1", "price": 100000, "transfer_date": "2018-01-01 00:00"},
        {"town": "T1", "price": 120000, "transfer_date": "2019-01-01 00:00"},
        {"town": "T2", "price": 300000, "transfer_date": "2018-01-01 00:00"},
    ])))


def test_checks_on_dirty_input(spark):
    ids = spark.createDataFrame([("a",), ("a",), (None,), (None,)], "transaction_id string")
    assert Q.check_not_null(ids, "transaction_id").count() == 2
    assert [r.transaction_id for r in Q.check_unique(ids, "transaction_id").collect()] == ["a"]
    types = spark.createDataFrame([("Detached",), ("Castle",), ("Castle",), (None,)], "property_type string")
    bad = Q.check_accepted_values(types, "property_type", ["Detached", "Terraced"]).collect()
    assert [(r.property_type, r.rows) for r in bad] == [("Castle", 2)]
    prices = spark.createDataFrame([(1,), (0,), (-5,), (None,)], "sale_price_gbp long")
    assert Q.check_column_range(prices, F.col("sale_price_gbp") > 0).count() == 2
    flags = spark.createDataFrame([(True, "KENT"), (False, "KENT"), (None, None)], "is_london boolean, county string")
    assert Q.check_row_expression(flags, F.col("is_london") == (F.col("county") == "GREATER LONDON")).count() == 1
    bands = spark.createDataFrame([(100000, "Under £100k"), (100000, "£100k–£250k")], "sale_price_gbp long, price_band string")
    lowest = (F.col("sale_price_gbp") >= 0) & (F.col("sale_price_gbp") < 100000)
    assert Q.check_scoped_expression(bands, lowest, F.col("price_band") == "Under £100k").count() == 1
    keys = spark.createDataFrame([(2020, "ASH ROAD", None)] * 2, "sale_year int, street string, postcode_sector string")
    assert Q.check_unique_combination(keys, ["sale_year", "street", "postcode_sector"]).count() == 1


def test_street_single_county_warning(spark):
    sales = enrich_sales(stage_sales(raw(spark, [
        {"county": "KENT"}, {"county": "ESSEX"}, {"county": ""},
    ])))
    rows = check_street_single_county(sales).collect()
    assert [(r.street, r.postcode_district, r.county_count) for r in rows] == [("ASH ROAD", "AB1", 2)]


def test_quality_report_covers_every_rule(spark, odd_dir):
    from terrace.jobs.analysis import quality_report

    report = quality_report(spark, odd_dir).collect()
    assert len(report) == 92
    assert {r.status for r in report} <= {"pass", "fail", "warn"}
    by_check = {(r.model, r.check): r for r in report}
    assert by_check[("enriched_sales", "street_postcode_single_county")].severity == "warn"


def test_affordability_quartile_median_and_pressure(spark):
    from terrace.plans.analysis import affordability_by_district

    # 2019: prices 100..800k (8 sales) -> lower quartile is the 2nd (200k), median the 4th (400k).
    # 2020: 5 sales -> quartile is the 2nd (260k), median the 3rd (420k); an unpriced sale is left out.
    # 2022 follows a missing year, so it has no growth.
    rows = [{"price": p * 1000, "transfer_date": "2019-03-01 00:00"} for p in (800, 100, 700, 200, 600, 300, 500, 400)]
    rows += [{"price": p * 1000, "transfer_date": "2020-03-01 00:00"} for p in (900, 260, 420, 100, 500)]
    rows += [{"price": None, "transfer_date": "2020-04-01 00:00"}, {"price": 5, "transfer_date": "2022-01-01 00:00"},
             {"price": 1, "district": None}]
    got = {r.sale_year: r for r in affordability_by_district(enrich_sales(stage_sales(raw(spark, rows)))).collect()}
    assert set(got) == {2019, 2020, 2022}
    assert (got[2019].priced_sales, got[2019].lower_quartile_price_gbp, got[2019].median_price_gbp) == (8, 200000, 400000)
    assert got[2019].lower_quartile_growth_pct is None and got[2019].entry_pressure is None
    assert (got[2020].priced_sales, got[2020].lower_quartile_price_gbp, got[2020].median_price_gbp) == (5, 260000, 420000)
    assert got[2020].lower_quartile_growth_pct == pytest.approx(30.0)
    assert got[2020].median_growth_pct == pytest.approx(5.0)
    assert got[2020].entry_pressure is True
    assert got[2020].lower_quartile_to_median == pytest.approx(260 / 420)
    assert got[2022].median_growth_pct is None


def test_mix_adjusted_index_ignores_a_shift_in_mix(spark):
    from terrace.plans.analysis import district_mix_adjusted_index

    # Flats sell at 100k and detached homes at 400k in both months; only the
    # mix changes (3 flats + 1 detached, then 1 flat + 3 detached).
    jan = [{"property_type": "F", "price": 100000, "transfer_date": "2021-01-05 00:00"}] * 3
    jan += [{"property_type": "D", "price": 400000, "transfer_date": "2021-01-06 00:00"}]
    feb = [{"property_type": "F", "price": 100000, "transfer_date": "2021-02-05 00:00"}]
    feb += [{"property_type": "D", "price": 400000, "transfer_date": "2021-02-06 00:00"}] * 3
    odd = [{"property_type": "X", "price": 900000, "transfer_date": "2021-02-07 00:00"},
           {"price": 0, "transfer_date": "2021-02-08 00:00"}]
    rows = district_mix_adjusted_index(enrich_sales(stage_sales(raw(spark, jan + feb + odd)))).orderBy("sale_month").collect()
    assert [(r.sale_month, r.sales, r.cells) for r in rows] == [(1, 4, 2), (2, 4, 2)]
    assert rows[0].mix_adjusted_index == pytest.approx(100.0)
    assert rows[1].mix_adjusted_index == pytest.approx(100.0)
    # Equal weights (4 sales of each type overall): the level is the geometric mean of 100k and 400k.
    assert rows[1].mix_adjusted_price_gbp == pytest.approx(200000.0)
    # The plain geometric mean moves from 100k^0.75 * 400k^0.25 to 100k^0.25 * 400k^0.75, a factor of 2.
    assert rows[1].raw_index == pytest.approx(200.0)
