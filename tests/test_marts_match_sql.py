"""The staged, enriched and mart jobs agree with their plain SQL statements."""

from __future__ import annotations

import pytest

from terrace.jobs import marts as jobs
from terrace.jobs import marts_sql as sql

from helpers import assert_same_rows

CASES = [
    (jobs.stage_sales, sql.STAGED_SALES_SQL),
    (jobs.enrich_sales, sql.ENRICHED_SALES_SQL),
    (jobs.build_transactions, sql.TRANSACTIONS_SQL),
    (jobs.load_raw_sales, sql.RAW_SALES_SQL),
    (jobs.street_yearly_prices, sql.STREET_YEARLY_PRICES_SQL),
    (jobs.price_trends, sql.PRICE_TRENDS_SQL),
    (jobs.newbuild_premium, sql.NEWBUILD_PREMIUM_SQL),
    (jobs.missing_postcode_report, sql.MISSING_POSTCODE_SQL),
    (jobs.search_streets, sql.SEARCH_STREETS_SQL),
    (jobs.build_all_marts, sql.BUILD_ALL_MARTS_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, statement):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), statement, data_dir)
