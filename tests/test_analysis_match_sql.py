"""Analysis, geography and check jobs agree with their plain SQL statements."""

from __future__ import annotations

import pytest

from terrace.jobs import analysis as jobs
from terrace.jobs import analysis_sql as sql

from helpers import assert_same_rows

CASES = [
    (jobs.enrich_geography, sql.GEO_SALES_SQL),
    (jobs.open_market_sales, sql.OPEN_MARKET_SALES_SQL),
    (jobs.newbuild_premium_district, sql.NEWBUILD_PREMIUM_DISTRICT_SQL),
    (jobs.london_vs_rest, sql.LONDON_VS_REST_SQL),
    (jobs.area_growth_district, sql.AREA_GROWTH_DISTRICT_SQL),
    (jobs.area_growth_county, sql.AREA_GROWTH_COUNTY_SQL),
    (jobs.high_return_districts, sql.HIGH_RETURN_DISTRICTS_SQL),
    (jobs.event_impact, sql.EVENT_IMPACT_SQL),
    (jobs.flats_vs_houses, sql.FLATS_VS_HOUSES_SQL),
    (jobs.district_yearly_price_stats, sql.DISTRICT_YEARLY_PRICE_STATS_SQL),
    (jobs.price_band_distribution, sql.PRICE_BAND_DISTRIBUTION_SQL),
    (jobs.property_type_mix, sql.PROPERTY_TYPE_MIX_SQL),
    (jobs.region_yearly_prices, sql.REGION_YEARLY_PRICES_SQL),
    (jobs.top_streets_by_volume, sql.TOP_STREETS_BY_VOLUME_SQL),
    (jobs.district_growth_ranking, sql.DISTRICT_GROWTH_RANKING_SQL),
    (jobs.rolling_12m_district_prices, sql.ROLLING_12M_DISTRICT_PRICES_SQL),
    (jobs.price_outliers, sql.PRICE_OUTLIERS_SQL),
    (jobs.affordability_by_district, sql.AFFORDABILITY_BY_DISTRICT_SQL),
    (jobs.seasonality_index, sql.SEASONALITY_INDEX_SQL),
    (jobs.price_heat_grid, sql.PRICE_HEAT_GRID_SQL),
    (jobs.street_spelling_variants, sql.STREET_SPELLING_VARIANTS_SQL),
    (jobs.postcode_sector_yearly_prices, sql.POSTCODE_SECTOR_YEARLY_PRICES_SQL),
    (jobs.street_single_county_check, sql.STREET_SINGLE_COUNTY_CHECK_SQL),
    (jobs.postcode_coverage_by_county, sql.POSTCODE_COVERAGE_BY_COUNTY_SQL),
    (jobs.sales_in_terminated_postcodes, sql.SALES_IN_TERMINATED_POSTCODES_SQL),
    (jobs.check_staged_not_null, sql.CHECK_STAGED_NOT_NULL_SQL),
    (jobs.check_staged_unique_ids, sql.CHECK_STAGED_UNIQUE_IDS_SQL),
    (jobs.check_raw_accepted_codes, sql.CHECK_RAW_ACCEPTED_CODES_SQL),
    (jobs.check_transaction_rules, sql.CHECK_TRANSACTION_RULES_SQL),
    (jobs.check_street_yearly_key_repeats, sql.CHECK_STREET_YEARLY_KEY_REPEATS_SQL),
    (jobs.duplicate_record_report, sql.DUPLICATE_RECORD_REPORT_SQL),
    (jobs.change_record_audit, sql.CHANGE_RECORD_AUDIT_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, statement):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), statement, data_dir)


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_mix_adjusted_index_matches_sql_within_float_error(spark, request, which):
    # Logs and exponentials summed in another order differ in the last bits,
    # so the rows are matched on their keys and compared with a tolerance.
    from helpers import duckdb_rows

    data_dir = request.getfixturevalue(which)
    df = jobs.district_mix_adjusted_index(spark, data_dir)
    cols, expected = duckdb_rows(sql.DISTRICT_MIX_ADJUSTED_INDEX_SQL, data_dir)
    assert df.columns == cols
    got = {tuple(r)[:3]: tuple(r)[3:] for r in df.collect()}
    want = {tuple(r)[:3]: tuple(r)[3:] for r in expected}
    assert got.keys() == want.keys() and len(got) == len(expected)
    for key, values in want.items():
        assert got[key] == pytest.approx(values, rel=1e-9), key
