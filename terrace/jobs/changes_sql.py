"""Plain SQL statements of what the change jobs return, for DuckDB."""

_RAW = ("transaction_id, price, transfer_date, postcode, property_type, old_new, duration, paon, saon, "
        "street, locality, town, district, county, ppd_category, record_status")

CURRENT_SALES_SNAPSHOT_SQL = f"""
WITH valid AS (SELECT * FROM price_paid WHERE record_status IN ('A', 'C', 'D')),
flags AS (
  SELECT transaction_id, bool_or(record_status = 'D') AS has_d, bool_or(record_status = 'C') AS has_c
  FROM valid GROUP BY transaction_id
)
SELECT DISTINCT {', '.join('v.' + c for c in _RAW.split(', '))}
FROM valid v JOIN flags f ON f.transaction_id = v.transaction_id
WHERE NOT f.has_d AND ((f.has_c AND v.record_status = 'C') OR (NOT f.has_c AND v.record_status = 'A'))
"""

APPLY_CHANGES_SQL = f"""
WITH snap AS ({CURRENT_SALES_SNAPSHOT_SQL}),
latest AS (
  SELECT * FROM price_paid_updates WHERE record_status IN ('A', 'C', 'D')
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY seq DESC) = 1
)
SELECT * FROM snap WHERE transaction_id NOT IN (SELECT transaction_id FROM latest)
UNION ALL
SELECT {_RAW} FROM latest WHERE record_status <> 'D'
"""

MARKET_ACTIVITY_SQL = f"""
WITH cur AS ({APPLY_CHANGES_SQL}),
d AS (
  SELECT CAST(year(CAST(substr(transfer_date, 1, 10) AS DATE)) AS INTEGER) AS sale_year,
    CAST(month(CAST(substr(transfer_date, 1, 10) AS DATE)) AS INTEGER) AS sale_month,
    nullif(county, '') AS county, nullif(district, '') AS district, price
  FROM cur
)
SELECT sale_year, sale_month, county, district, count(*) AS transaction_count,
  CAST(sum(price) AS BIGINT) AS total_value_gbp, avg(price) AS avg_price_gbp
FROM d GROUP BY ALL
"""

TRANSACTIONS_UPSERT_SQL = f"""
WITH cur AS ({APPLY_CHANGES_SQL}),
staged AS (
  SELECT transaction_id, price AS sale_price_gbp,
    CAST(substr(transfer_date, 1, 10) AS DATE) AS sale_date,
    CAST(year(CAST(substr(transfer_date, 1, 10) AS DATE)) AS INTEGER) AS sale_year,
    CAST(month(CAST(substr(transfer_date, 1, 10) AS DATE)) AS INTEGER) AS sale_month,
    postcode,
    CASE property_type WHEN 'D' THEN 'Detached' WHEN 'S' THEN 'Semi-Detached' WHEN 'T' THEN 'Terraced'
      WHEN 'F' THEN 'Flat/Maisonette' WHEN 'O' THEN 'Other' END AS property_type,
    CASE old_new WHEN 'Y' THEN 'New Build' WHEN 'N' THEN 'Established' END AS build_status,
    CASE duration WHEN 'F' THEN 'Freehold' WHEN 'L' THEN 'Leasehold' END AS tenure,
    nullif(street, '') AS street, nullif(town, '') AS town_city, nullif(district, '') AS district,
    nullif(county, '') AS county,
    CASE ppd_category WHEN 'A' THEN 'Standard' WHEN 'B' THEN 'Additional' END AS ppd_category
  FROM cur WHERE record_status <> 'D'
)
SELECT transaction_id, sale_date, sale_year, sale_month, sale_price_gbp,
  CASE WHEN sale_price_gbp < 100000 THEN 'Under £100k'
       WHEN sale_price_gbp < 250000 THEN '£100k–£250k'
       WHEN sale_price_gbp < 500000 THEN '£250k–£500k'
       WHEN sale_price_gbp < 1000000 THEN '£500k–£1m'
       ELSE 'Over £1m' END AS price_band,
  property_type, build_status, tenure, ppd_category,
  county = 'GREATER LONDON' AS is_london, build_status = 'New Build' AS is_new_build,
  tenure = 'Leasehold' AS is_leasehold, county, district, town_city, postcode, street
FROM staged
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH a AS (
  SELECT DISTINCT ON (seq) seq, published, transfer_date FROM price_paid_updates WHERE record_status = 'A'
),
l AS (
  SELECT CAST(year(published) AS INTEGER) AS pub_year, CAST(month(published) AS INTEGER) AS pub_month,
    CAST(CAST(published AS DATE) - CAST(substr(transfer_date, 1, 10) AS DATE) AS INTEGER) AS lag_days
  FROM a
)
SELECT pub_year, pub_month, count(*) AS new_sales, count(*) FILTER (WHERE lag_days > 90) AS late_90,
  count(*) FILTER (WHERE lag_days > 365) AS late_365, max(lag_days) AS max_lag_days,
  CAST(quantile_disc(lag_days, 0.5) AS INTEGER) AS median_lag_days
FROM l GROUP BY ALL
"""

SALES_VERSION_HISTORY_SQL = f"""
WITH snap AS ({CURRENT_SALES_SNAPSHOT_SQL}),
c AS (SELECT DISTINCT ON (seq) * FROM price_paid_updates WHERE record_status IN ('A', 'C', 'D')),
v AS (
  SELECT {_RAW}, NULL::BIGINT AS valid_from_seq, NULL::TIMESTAMP AS valid_from FROM snap
  UNION ALL
  SELECT {_RAW}, seq, published FROM c WHERE record_status <> 'D'
),
e AS (SELECT v.*, (SELECT min(seq) FROM c WHERE c.transaction_id = v.transaction_id AND (v.valid_from_seq IS NULL OR seq > v.valid_from_seq)) AS valid_to_seq FROM v)
SELECT e.*, c.published AS valid_to, e.valid_to_seq IS NULL AS is_current FROM e LEFT JOIN c ON c.seq = e.valid_to_seq
"""
