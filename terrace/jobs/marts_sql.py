"""Plain SQL statements of what the mart jobs return, for DuckDB.

Each statement reads the input tables under their own names, so the tests can
compare a job's result with an independent formulation.
"""

STAGED_SALES_SQL = """
SELECT
  transaction_id,
  price AS sale_price_gbp,
  CAST(substr(transfer_date, 1, 10) AS DATE) AS sale_date,
  CAST(year(CAST(substr(transfer_date, 1, 10) AS DATE)) AS INTEGER) AS sale_year,
  CAST(month(CAST(substr(transfer_date, 1, 10) AS DATE)) AS INTEGER) AS sale_month,
  postcode,
  CASE property_type WHEN 'D' THEN 'Detached' WHEN 'S' THEN 'Semi-Detached' WHEN 'T' THEN 'Terraced'
    WHEN 'F' THEN 'Flat/Maisonette' WHEN 'O' THEN 'Other' END AS property_type,
  CASE old_new WHEN 'Y' THEN 'New Build' WHEN 'N' THEN 'Established' END AS build_status,
  CASE duration WHEN 'F' THEN 'Freehold' WHEN 'L' THEN 'Leasehold' END AS tenure,
  nullif(saon, '') AS flat_number,
  nullif(paon, '') AS house_number_or_name,
  nullif(street, '') AS street,
  nullif(locality, '') AS locality,
  nullif(town, '') AS town_city,
  nullif(district, '') AS district,
  nullif(county, '') AS county,
  CASE ppd_category WHEN 'A' THEN 'Standard' WHEN 'B' THEN 'Additional' END AS ppd_category,
  record_status
FROM price_paid
WHERE record_status <> 'D'
"""

ENRICHED_SALES_SQL = f"""
WITH staged AS ({STAGED_SALES_SQL})
SELECT
  transaction_id, sale_date, sale_year, sale_month, sale_price_gbp, property_type, build_status,
  tenure, ppd_category, postcode, flat_number, house_number_or_name, street, locality, town_city,
  district, county,
  'Unknown' AS region,
  CAST(NULL AS VARCHAR) AS local_authority_name,
  CAST(NULL AS DOUBLE) AS latitude,
  CAST(NULL AS DOUBLE) AS longitude,
  county = 'GREATER LONDON' AS is_london,
  build_status = 'New Build' AS is_new_build,
  tenure = 'Leasehold' AS is_leasehold,
  ppd_category = 'Additional' AS is_additional_ppd,
  CASE WHEN sale_price_gbp < 100000 THEN 'Under £100k'
       WHEN sale_price_gbp < 250000 THEN '£100k–£250k'
       WHEN sale_price_gbp < 500000 THEN '£250k–£500k'
       WHEN sale_price_gbp < 1000000 THEN '£500k–£1m'
       ELSE 'Over £1m' END AS price_band
FROM staged
"""

TRANSACTIONS_SQL = f"""
WITH enriched AS ({ENRICHED_SALES_SQL})
SELECT transaction_id, sale_date, sale_year, sale_month, sale_price_gbp, price_band, property_type,
  build_status, tenure, ppd_category, is_london, is_new_build, is_leasehold, is_additional_ppd,
  region, local_authority_name, county, district, town_city, locality, postcode, latitude,
  longitude, flat_number, house_number_or_name, street
FROM enriched
"""

RAW_SALES_SQL = "SELECT * FROM price_paid"

# The price in force in a year is looked up by an as-of join on the priced years.
STREET_YEARLY_PRICES_SQL = f"""
WITH enriched AS ({ENRICHED_SALES_SQL}),
sales AS (
  SELECT sale_year AS y, sale_price_gbp AS p, to_json(place)::VARCHAR AS k, place
  FROM (SELECT *, struct_pack(street, county, district, town_city,
                              postcode_sector := CASE WHEN length(trim(postcode)) > 2 THEN left(trim(postcode), length(trim(postcode)) - 2) END,
                              has_postcode := length(coalesce(trim(postcode), '')) > 2) AS place
        FROM enriched WHERE street IS NOT NULL)
),
stats AS (
  SELECT k, y, count(*) AS n, avg(p) AS mean, quantile_disc(p, 0.5)::BIGINT AS med, min(p) AS low, max(p) AS high, sum(p)::BIGINT AS total
  FROM sales GROUP BY k, y
),
spans AS (
  SELECT k, any_value(place) AS place, unnest(list_filter((SELECT list(DISTINCT y) FROM sales), lambda x: x >= min(y))) AS y
  FROM sales GROUP BY k
)
SELECT spans.y AS sale_year, place.street, place.county, place.district, place.town_city, place.postcode_sector, place.has_postcode,
  coalesce(stats.n, 0) AS transaction_count, stats.mean AS avg_sale_price_gbp, stats.med AS median_sale_price_gbp,
  stats.low AS min_sale_price_gbp, stats.high AS max_sale_price_gbp, stats.total AS total_sale_value_gbp,
  priced.mean AS avg_sale_price_gbp_filled, priced.med AS median_sale_price_gbp_filled
FROM spans
ASOF JOIN (SELECT * FROM stats WHERE mean IS NOT NULL) AS priced ON priced.k = spans.k AND spans.y >= priced.y
LEFT JOIN stats ON stats.k = spans.k AND stats.y = spans.y
"""


def _trends_sql(street_yearly_sql: str, partition: str, order: str) -> str:
    return f"""
WITH syp AS ({street_yearly_sql}),
lagged AS (
  SELECT *, lag(avg_sale_price_gbp_filled) OVER w AS prev_year_avg_price_gbp,
    avg(avg_sale_price_gbp_filled) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_raw
  FROM syp
  WINDOW w AS (PARTITION BY {partition} ORDER BY {order})
)
SELECT sale_year, street, county, district, town_city, postcode_sector, has_postcode,
  transaction_count, avg_sale_price_gbp, avg_sale_price_gbp_filled, median_sale_price_gbp,
  median_sale_price_gbp_filled, prev_year_avg_price_gbp,
  CASE WHEN prev_year_avg_price_gbp IS NULL OR prev_year_avg_price_gbp = 0 THEN NULL
       ELSE round((avg_sale_price_gbp_filled - prev_year_avg_price_gbp) / prev_year_avg_price_gbp
                  * 100.0 * 100.0) / 100.0 + 0.0 END AS yoy_avg_price_change_pct,
  round(rolling_raw) + 0.0 AS rolling_3yr_avg_price_gbp
FROM lagged
"""


PRICE_TRENDS_SQL = _trends_sql(
    STREET_YEARLY_PRICES_SQL,
    "street, county, district, town_city, postcode_sector, has_postcode",
    "sale_year",
)

NEWBUILD_PREMIUM_SQL = f"""
WITH sides AS (
  SELECT sale_year, street, county, district, town_city,
    CASE WHEN length(trim(postcode)) > 2 THEN left(trim(postcode), length(trim(postcode)) - 2) END AS postcode_sector,
    length(coalesce(trim(postcode), '')) > 2 AS has_postcode, property_type,
    avg(sale_price_gbp) FILTER (is_new_build) AS new_build_avg_price_gbp,
    avg(sale_price_gbp) FILTER (NOT is_new_build) AS established_avg_price_gbp,
    (quantile_disc(sale_price_gbp, 0.5) FILTER (is_new_build))::BIGINT AS new_build_median_price_gbp,
    (quantile_disc(sale_price_gbp, 0.5) FILTER (NOT is_new_build))::BIGINT AS established_median_price_gbp,
    count(*) FILTER (is_new_build) AS new_build_count,
    count(*) FILTER (NOT is_new_build) AS established_count
  FROM ({ENRICHED_SALES_SQL})
  WHERE street IS NOT NULL AND (is_leasehold OR (tenure = 'Freehold' AND property_type <> 'Flat/Maisonette'))
  GROUP BY ALL
  HAVING count(sale_price_gbp) FILTER (is_new_build) > 0 AND count(sale_price_gbp) FILTER (NOT is_new_build) > 0
)
SELECT *, round(new_build_avg_price_gbp - established_avg_price_gbp) + 0.0 AS avg_premium_gbp,
  round((new_build_avg_price_gbp - established_avg_price_gbp) / nullif(established_avg_price_gbp, 0) * 100.0 * 100.0) / 100.0 + 0.0 AS avg_premium_pct,
  new_build_median_price_gbp - established_median_price_gbp AS median_premium_gbp
FROM sides
"""

MISSING_POSTCODE_SQL = f"""
WITH enriched AS ({ENRICHED_SALES_SQL}),
reasoned AS (
  SELECT *,
    CASE WHEN postcode IS NULL THEN 'null'
         WHEN NOT regexp_matches(postcode, '\\S') THEN 'empty_string'
         WHEN length(postcode) <= 2 THEN 'too_short' END AS missing_reason
  FROM enriched
  WHERE street IS NOT NULL AND county IS NOT NULL
)
SELECT street, county, district, town_city, locality, postcode, missing_reason,
  count(*) AS transaction_count, min(sale_date) AS earliest_sale, max(sale_date) AS latest_sale,
  avg(sale_price_gbp) AS avg_sale_price_gbp, min(sale_price_gbp) AS min_sale_price_gbp,
  max(sale_price_gbp) AS max_sale_price_gbp
FROM reasoned
WHERE missing_reason IS NOT NULL
GROUP BY ALL
"""

SEARCH_STREETS_SQL = f"""
WITH syp AS ({STREET_YEARLY_PRICES_SQL})
SELECT sale_year, street, county, district, town_city, postcode_sector, has_postcode,
  transaction_count, avg_sale_price_gbp, median_sale_price_gbp, avg_sale_price_gbp_filled,
  median_sale_price_gbp_filled
FROM syp
WHERE lower(street) LIKE '%mill%' OR postcode_sector = 'JA1 2'
"""

BUILD_ALL_MARTS_SQL = f"""
SELECT 'transactions' AS table_name, count(*) AS row_count FROM ({TRANSACTIONS_SQL})
UNION ALL SELECT 'street_yearly_prices', count(*) FROM ({STREET_YEARLY_PRICES_SQL})
UNION ALL SELECT 'price_trends', count(*) FROM ({PRICE_TRENDS_SQL})
UNION ALL SELECT 'newbuild_premium', count(*) FROM ({NEWBUILD_PREMIUM_SQL})
UNION ALL SELECT 'missing_postcode', count(*) FROM ({MISSING_POSTCODE_SQL})
"""
