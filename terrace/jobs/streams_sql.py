"""Plain SQL statements of what the streaming jobs hold after the whole stream, for DuckDB."""

from terrace.jobs.changes_sql import APPLY_CHANGES_SQL

UPDATE_STREAM_DEDUP_SQL = """
SELECT DISTINCT ON (seq) seq, published, transaction_id, price, transfer_date, postcode, property_type,
  old_new, duration, paon, saon, street, locality, town, district, county, ppd_category, record_status
FROM price_paid_updates
"""

CHANGE_VOLUME_STREAM_SQL = """
SELECT CAST(published AS DATE) AS pub_date, county, record_status, count(DISTINCT seq) AS changes
FROM price_paid_updates GROUP BY ALL
"""

APPLY_CHANGES_STREAM_SQL = APPLY_CHANGES_SQL

COUNTY_PRICE_ALERTS_SQL = """
WITH counted AS (
  SELECT DISTINCT seq, county, price, CAST(date_trunc('month', published) AS DATE) AS release_month
  FROM price_paid_updates
  WHERE record_status = 'A' AND ppd_category = 'A' AND price > 0 AND county <> ''
), compared AS (
  SELECT r.county, r.release_month, r.sales, r.avg_price_gbp, count(*) AS prior_sales, avg(c.price) AS prior_avg_price_gbp
  FROM (SELECT county, release_month, count(*) AS sales, avg(price) AS avg_price_gbp FROM counted GROUP BY ALL) r
  JOIN counted c ON c.county = r.county AND c.release_month < r.release_month AND c.release_month >= r.release_month - INTERVAL 3 MONTH
  GROUP BY ALL
)
SELECT *, (avg_price_gbp - prior_avg_price_gbp) / prior_avg_price_gbp * 100 AS change_pct
FROM compared
WHERE sales >= 10 AND prior_sales >= 10 AND abs((avg_price_gbp - prior_avg_price_gbp) / prior_avg_price_gbp * 100) >= 10
"""
