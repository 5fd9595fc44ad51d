"""Plain SQL statements of what the analysis and check jobs return, for DuckDB.

Sketch-based jobs (approximate medians, deciles, distinct counts) have no
exact statement; their tests check the rank and error bounds instead.
"""

from terrace.jobs.marts_sql import ENRICHED_SALES_SQL, STAGED_SALES_SQL, STREET_YEARLY_PRICES_SQL, TRANSACTIONS_SQL

_KEY = "upper(regexp_replace({c}, '\\s', '', 'g'))"

GEO_SALES_SQL = f"""
WITH enriched AS ({ENRICHED_SALES_SQL}),
dir AS (
  SELECT {_KEY.format(c='postcode')} AS k, region AS d_region, local_authority_name AS d_la,
    latitude AS d_lat, longitude AS d_lon
  FROM postcode_directory
)
SELECT transaction_id, sale_date, sale_year, sale_month, sale_price_gbp, property_type, build_status,
  tenure, ppd_category, postcode, flat_number, house_number_or_name, street, locality, town_city,
  district, county,
  CASE WHEN d.k IS NULL THEN region ELSE d_region END AS region,
  CASE WHEN d.k IS NULL THEN local_authority_name ELSE d_la END AS local_authority_name,
  CASE WHEN d.k IS NULL THEN latitude ELSE d_lat END AS latitude,
  CASE WHEN d.k IS NULL THEN longitude ELSE d_lon END AS longitude,
  is_london, is_new_build, is_leasehold, is_additional_ppd, price_band
FROM enriched e LEFT JOIN dir d ON d.k = {_KEY.format(c='e.postcode')} AND length({_KEY.format(c='e.postcode')}) > 0
"""

OPEN_MARKET_SALES_SQL = f"""
WITH enriched AS ({ENRICHED_SALES_SQL})
SELECT transaction_id, sale_date, sale_year, sale_month, sale_price_gbp, property_type, build_status,
  tenure, ppd_category, postcode, street, town_city, district, county, is_london, is_new_build,
  is_leasehold, price_band
FROM enriched WHERE ppd_category = 'Standard'
"""

NEWBUILD_PREMIUM_DISTRICT_SQL = f"""
WITH enriched AS ({ENRICHED_SALES_SQL}),
s AS (
  SELECT * FROM enriched
  WHERE district IS NOT NULL AND sale_price_gbp IS NOT NULL AND property_type IS NOT NULL
    AND (tenure = 'Leasehold' OR (tenure = 'Freehold' AND property_type <> 'Flat/Maisonette'))
),
g AS (
  SELECT district, sale_year, property_type,
    count(*) FILTER (WHERE build_status = 'New Build') AS new_build_count,
    count(*) FILTER (WHERE build_status = 'Established') AS established_count,
    avg(sale_price_gbp) FILTER (WHERE build_status = 'New Build') AS new_build_avg_price_gbp,
    avg(sale_price_gbp) FILTER (WHERE build_status = 'Established') AS established_avg_price_gbp
  FROM s GROUP BY ALL
)
SELECT *, (new_build_avg_price_gbp - established_avg_price_gbp) / nullif(established_avg_price_gbp, 0) * 100.0
  AS avg_premium_pct
FROM g WHERE new_build_count > 0 AND established_count > 0
"""

LONDON_VS_REST_SQL = f"""
WITH enriched AS ({ENRICHED_SALES_SQL}),
s AS (
  SELECT sale_year, is_london, sale_price_gbp, CASE WHEN is_london THEN district ELSE county END AS area
  FROM enriched WHERE is_london IS NOT NULL
)
SELECT sale_year, is_london, 'area' AS row_type, area, count(*) AS transaction_count,
  avg(sale_price_gbp) AS avg_price_gbp, CAST(quantile_disc(sale_price_gbp, 0.5) AS BIGINT) AS median_price_gbp
FROM s GROUP BY sale_year, is_london, area
UNION ALL
SELECT sale_year, is_london, 'total', NULL, count(*), avg(sale_price_gbp),
  CAST(quantile_disc(sale_price_gbp, 0.5) AS BIGINT)
FROM s GROUP BY sale_year, is_london
"""


def _area_growth_sql(level: str) -> str:
    return f"""
WITH enriched AS ({ENRICHED_SALES_SQL}),
y AS (
  SELECT {level}, sale_year, count(*) AS transaction_count, avg(sale_price_gbp) AS avg_price_gbp
  FROM enriched WHERE {level} IS NOT NULL AND sale_price_gbp IS NOT NULL GROUP BY ALL
)
SELECT c.{level}, c.sale_year, c.transaction_count, c.avg_price_gbp, p.avg_price_gbp AS prev_avg_price_gbp,
  (c.avg_price_gbp - p.avg_price_gbp) / nullif(p.avg_price_gbp, 0) * 100.0 AS growth_pct
FROM y c LEFT JOIN y p ON p.{level} = c.{level} AND p.sale_year = c.sale_year - 1
"""


AREA_GROWTH_DISTRICT_SQL = _area_growth_sql("district")
AREA_GROWTH_COUNTY_SQL = _area_growth_sql("county")

HIGH_RETURN_DISTRICTS_SQL = f"""
WITH enriched AS ({ENRICHED_SALES_SQL}),
e AS (SELECT * FROM enriched WHERE district IS NOT NULL AND sale_price_gbp IS NOT NULL),
dy AS (SELECT district, sale_year, count(*) AS n, avg(sale_price_gbp) AS m FROM e GROUP BY ALL),
nat AS (SELECT sale_year, avg(sale_price_gbp) AS m FROM e GROUP BY ALL),
b AS (SELECT min(sale_year) AS y0, max(sale_year) AS y1 FROM e),
elig AS (
  SELECT d0.district, d0.m AS first_m, d1.m AS last_m, b.y1 - b.y0 AS span
  FROM b JOIN dy d0 ON d0.sale_year = b.y0 JOIN dy d1 ON d1.sale_year = b.y1 AND d1.district = d0.district
  WHERE d0.n >= 20 AND d1.n >= 20 AND b.y1 > b.y0
),
beats AS (
  SELECT c.district, count(*) AS k
  FROM dy c JOIN dy p ON p.district = c.district AND p.sale_year = c.sale_year - 1
  JOIN nat nc ON nc.sale_year = c.sale_year JOIN nat np ON np.sale_year = c.sale_year - 1
  WHERE c.m / p.m > nc.m / np.m
  GROUP BY c.district
),
r AS (
  SELECT elig.district, first_m, last_m, pow(last_m / first_m, 1.0::DOUBLE / span) - 1 AS cagr,
    coalesce(beats.k, 0) AS ybn
  FROM elig LEFT JOIN beats ON beats.district = elig.district
),
ranked AS (SELECT *, row_number() OVER (ORDER BY cagr DESC, district ASC) AS rn FROM r)
SELECT CAST(rn AS INTEGER) AS rank, district, first_m AS avg_price_first_year, last_m AS avg_price_last_year,
  cagr, CAST(ybn AS INTEGER) AS years_beating_national
FROM ranked WHERE rn <= 10
"""

EVENT_IMPACT_SQL = f"""
WITH geo AS ({GEO_SALES_SQL}),
mx AS (SELECT max(sale_date) AS md FROM geo),
ev AS (
  SELECT event, scope, start_date AS s, CAST(coalesce(end_date, md + INTERVAL 1 DAY) AS DATE) AS e
  FROM market_events, mx
),
ev2 AS (SELECT *, CAST(e - s AS INTEGER) AS days FROM ev),
w AS (
  SELECT event, scope, days, 'during' AS win, s AS f, e AS t FROM ev2
  UNION ALL
  SELECT event, scope, days, 'before' AS win, CAST(s - days AS DATE) AS f, s AS t FROM ev2
),
hit AS (
  SELECT w.event, w.days, w.win, g.county, g.sale_price_gbp
  FROM w JOIN geo g ON g.sale_date >= w.f AND g.sale_date < w.t AND (w.scope = 'national' OR g.region = w.scope)
),
agg AS (
  SELECT event, county, any_value(days) AS days,
    count(*) FILTER (WHERE win = 'during') AS sales_during,
    count(*) FILTER (WHERE win = 'before') AS sales_before,
    avg(sale_price_gbp) FILTER (WHERE win = 'during') AS avg_price_during,
    avg(sale_price_gbp) FILTER (WHERE win = 'before') AS avg_price_before
  FROM hit GROUP BY event, county
)
SELECT *,
  CAST(sales_during - sales_before AS DOUBLE) / nullif(CAST(sales_before AS DOUBLE), 0) * 100.0 AS volume_change_pct,
  (avg_price_during - avg_price_before) / nullif(avg_price_before, 0) * 100.0 AS price_change_pct
FROM agg
"""

FLATS_VS_HOUSES_SQL = f"""
WITH enriched AS ({ENRICHED_SALES_SQL}),
s AS (
  SELECT district, sale_year, sale_price_gbp, property_type = 'Flat/Maisonette' AS is_flat
  FROM enriched
  WHERE district IS NOT NULL AND sale_price_gbp IS NOT NULL
    AND property_type IN ('Flat/Maisonette', 'Detached', 'Semi-Detached', 'Terraced')
),
y AS (
  SELECT district, sale_year,
    count(*) FILTER (WHERE is_flat) AS flat_count, avg(sale_price_gbp) FILTER (WHERE is_flat) AS flat_avg,
    count(*) FILTER (WHERE NOT is_flat) AS house_count, avg(sale_price_gbp) FILTER (WHERE NOT is_flat) AS house_avg
  FROM s GROUP BY ALL
),
g AS (
  SELECT c.district, c.sale_year, c.flat_count, c.flat_avg AS flat_avg_price_gbp,
    (c.flat_avg - p.flat_avg) / nullif(p.flat_avg, 0) * 100.0 AS flat_growth_pct,
    c.house_count, c.house_avg AS house_avg_price_gbp,
    (c.house_avg - p.house_avg) / nullif(p.house_avg, 0) * 100.0 AS house_growth_pct
  FROM y c LEFT JOIN y p ON p.district = c.district AND p.sale_year = c.sale_year - 1
)
SELECT *, flat_growth_pct - house_growth_pct AS growth_gap_pct FROM g
"""

DISTRICT_YEARLY_PRICE_STATS_SQL = f"""
WITH enriched AS ({ENRICHED_SALES_SQL})
SELECT county, district, sale_year, count(*) AS transaction_count, avg(sale_price_gbp) AS avg_price_gbp,
  CAST(quantile_disc(sale_price_gbp, 0.5) AS BIGINT) AS median_price_gbp,
  min(sale_price_gbp) AS min_price_gbp, max(sale_price_gbp) AS max_price_gbp,
  count(*) FILTER (WHERE is_new_build) / count(*) AS new_build_share
FROM enriched GROUP BY ALL
"""

PRICE_BAND_DISTRIBUTION_SQL = f"""
WITH enriched AS ({ENRICHED_SALES_SQL}),
c AS (SELECT sale_year, county, price_band, count(*) AS sales FROM enriched GROUP BY ALL)
SELECT *, sales / sum(sales) OVER (PARTITION BY sale_year, county) AS share FROM c
"""

PROPERTY_TYPE_MIX_SQL = f"""
WITH enriched AS ({ENRICHED_SALES_SQL}),
c AS (
  SELECT district, sale_year, property_type, count(*) AS sales, avg(sale_price_gbp) AS avg_price_gbp
  FROM enriched GROUP BY ALL
)
SELECT district, sale_year, property_type, sales,
  sales / sum(sales) OVER (PARTITION BY district, sale_year) AS share, avg_price_gbp
FROM c
"""

REGION_YEARLY_PRICES_SQL = f"""
WITH geo AS ({GEO_SALES_SQL})
SELECT region, sale_year, count(*) AS transaction_count, avg(sale_price_gbp) AS avg_price_gbp,
  CAST(quantile_disc(sale_price_gbp, 0.5) AS BIGINT) AS median_price_gbp
FROM geo GROUP BY ALL
"""

TOP_STREETS_BY_VOLUME_SQL = f"""
WITH enriched AS ({ENRICHED_SALES_SQL}),
c AS (
  SELECT county, street, town_city, count(*) AS sales, avg(sale_price_gbp) AS avg_price_gbp
  FROM enriched WHERE street IS NOT NULL AND county IS NOT NULL GROUP BY ALL
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY county ORDER BY sales DESC, street ASC, town_city ASC NULLS FIRST) AS rn
  FROM c
)
SELECT county, CAST(rn AS INTEGER) AS rank, street, town_city, sales, avg_price_gbp FROM r WHERE rn <= 5
"""

DISTRICT_GROWTH_RANKING_SQL = f"""
WITH g AS ({AREA_GROWTH_DISTRICT_SQL}),
f AS (SELECT * FROM g WHERE growth_pct IS NOT NULL)
SELECT sale_year, district, growth_pct,
  CAST(rank() OVER (PARTITION BY sale_year ORDER BY growth_pct DESC) AS INTEGER) AS growth_rank,
  count(*) OVER (PARTITION BY sale_year) AS ranked_districts
FROM f
"""

ROLLING_12M_DISTRICT_PRICES_SQL = f"""
WITH enriched AS ({ENRICHED_SALES_SQL}),
m AS (
  SELECT district, sale_year, sale_month, sale_year * 12 + sale_month AS mi, count(*) AS n,
    CAST(sum(sale_price_gbp) AS DOUBLE) AS total, count(sale_price_gbp) AS priced
  FROM enriched WHERE district IS NOT NULL GROUP BY ALL
)
SELECT district, sale_year, sale_month,
  CAST(sum(n) OVER w AS BIGINT) AS sales_12m,
  sum(total) OVER w / nullif(sum(priced) OVER w, 0) AS avg_price_12m
FROM m
WINDOW w AS (PARTITION BY district ORDER BY mi RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)
"""

AFFORDABILITY_BY_DISTRICT_SQL = f"""
WITH enriched AS ({ENRICHED_SALES_SQL}),
s AS (
  SELECT district, sale_year, sale_price_gbp AS p,
    row_number() OVER (PARTITION BY district, sale_year ORDER BY sale_price_gbp) AS pos,
    count(*) OVER (PARTITION BY district, sale_year) AS n
  FROM enriched WHERE district IS NOT NULL AND sale_price_gbp IS NOT NULL
),
y AS (
  SELECT district, sale_year, any_value(n) AS priced_sales,
    min(p) FILTER (WHERE pos = CAST(ceil(n * 0.25) AS BIGINT)) AS lq,
    min(p) FILTER (WHERE pos = CAST(ceil(n * 0.5) AS BIGINT)) AS med
  FROM s GROUP BY ALL
),
g AS (
  SELECT y.*,
    (y.lq - prev.lq) / nullif(CAST(prev.lq AS DOUBLE), 0) * 100 AS lq_growth,
    (y.med - prev.med) / nullif(CAST(prev.med AS DOUBLE), 0) * 100 AS med_growth
  FROM y LEFT JOIN y AS prev ON prev.district = y.district AND prev.sale_year = y.sale_year - 1
)
SELECT district, sale_year, priced_sales, lq AS lower_quartile_price_gbp, med AS median_price_gbp,
  lq / nullif(CAST(med AS DOUBLE), 0) AS lower_quartile_to_median,
  lq_growth AS lower_quartile_growth_pct, med_growth AS median_growth_pct,
  lq_growth > med_growth AS entry_pressure
FROM g
"""

DISTRICT_MIX_ADJUSTED_INDEX_SQL = f"""
WITH enriched AS ({ENRICHED_SALES_SQL}),
c AS (
  SELECT district, sale_year, sale_month, property_type, build_status,
    count(*) AS n, avg(ln(sale_price_gbp)) AS mean_log, sum(ln(sale_price_gbp)) AS log_sum
  FROM enriched
  WHERE district IS NOT NULL AND property_type IS NOT NULL AND build_status IS NOT NULL
    AND sale_price_gbp IS NOT NULL AND sale_price_gbp > 0
  GROUP BY ALL
),
w AS (
  SELECT district, property_type, build_status,
    sum(n) / sum(sum(n)) OVER (PARTITION BY district) AS weight, sum(log_sum) / sum(n) AS usual,
    sum(sum(log_sum)) OVER (PARTITION BY district) / sum(sum(n)) OVER (PARTITION BY district) AS district_level
  FROM c GROUP BY district, property_type, build_status
),
m AS (
  SELECT c.district, sale_year, sale_month, CAST(sum(n) AS BIGINT) AS sales, count(*) AS cells,
    sum(log_sum) / sum(n) AS raw_level, any_value(district_level) + sum(weight * (mean_log - usual)) / sum(weight) AS adj_level
  FROM c JOIN w USING (district, property_type, build_status)
  GROUP BY c.district, sale_year, sale_month
),
b AS (
  SELECT *, first(adj_level) OVER o AS adj0, first(raw_level) OVER o AS raw0
  FROM m WINDOW o AS (PARTITION BY district ORDER BY sale_year, sale_month)
)
SELECT district, sale_year, sale_month, sales, cells,
  exp(raw_level) AS geo_mean_price_gbp, exp(adj_level) AS mix_adjusted_price_gbp,
  exp(adj_level - adj0) * 100 AS mix_adjusted_index, exp(raw_level - raw0) * 100 AS raw_index
FROM b
"""

PRICE_OUTLIERS_SQL = f"""
WITH enriched AS ({ENRICHED_SALES_SQL}),
s AS (
  SELECT * FROM enriched
  WHERE district IS NOT NULL AND property_type IS NOT NULL AND sale_price_gbp IS NOT NULL
),
g AS (
  SELECT district, sale_year, property_type, CAST(quantile_disc(sale_price_gbp, 0.5) AS BIGINT) AS group_median
  FROM s GROUP BY ALL HAVING count(*) >= 10
)
SELECT s.transaction_id, s.district, s.sale_year, s.property_type, s.sale_price_gbp, g.group_median,
  s.sale_price_gbp / g.group_median AS ratio
FROM s JOIN g USING (district, sale_year, property_type)
WHERE s.sale_price_gbp > 5 * g.group_median OR s.sale_price_gbp * 5 < g.group_median
"""

SEASONALITY_INDEX_SQL = f"""
WITH enriched AS ({ENRICHED_SALES_SQL}),
m AS (SELECT sale_year, sale_month, count(*) AS sales FROM enriched GROUP BY ALL)
SELECT sale_year, sale_month, sales,
  sales / sum(sales) OVER (PARTITION BY sale_year) AS year_share,
  sales / (sum(sales) OVER (PARTITION BY sale_year) / 12.0) AS volume_index
FROM m
"""

PRICE_HEAT_GRID_SQL = f"""
WITH geo AS ({GEO_SALES_SQL})
SELECT floor(latitude * 10) / 10 AS cell_lat, floor(longitude * 10) / 10 AS cell_lon, sale_year,
  count(*) AS sales, avg(sale_price_gbp) AS avg_price_gbp
FROM geo WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY ALL
"""

STREET_SPELLING_VARIANTS_SQL = f"""
WITH enriched AS ({ENRICHED_SALES_SQL}),
s AS (
  SELECT upper(trim(regexp_replace(street, '\\s+', ' ', 'g'))) AS normalised, town_city, district, street
  FROM enriched WHERE street IS NOT NULL
)
SELECT normalised, town_city, district, list_sort(list(DISTINCT street)) AS variants, count(*) AS sales
FROM s GROUP BY ALL HAVING count(DISTINCT street) > 1
"""

POSTCODE_SECTOR_YEARLY_PRICES_SQL = f"""
WITH enriched AS ({ENRICHED_SALES_SQL}),
s AS (
  SELECT *, substr(trim(postcode), 1, length(trim(postcode)) - 2) AS postcode_sector
  FROM enriched WHERE length(trim(postcode)) > 2
)
SELECT postcode_sector, sale_year, count(*) AS transaction_count, avg(sale_price_gbp) AS avg_sale_price_gbp,
  CAST(quantile_disc(sale_price_gbp, 0.5) AS BIGINT) AS median_sale_price_gbp,
  min(sale_price_gbp) AS min_sale_price_gbp, max(sale_price_gbp) AS max_sale_price_gbp,
  count(DISTINCT street) AS street_count
FROM s GROUP BY ALL
"""

STREET_SINGLE_COUNTY_CHECK_SQL = f"""
WITH enriched AS ({ENRICHED_SALES_SQL})
SELECT street, substr(postcode, 1, 3) AS postcode_district, count(DISTINCT county) AS county_count
FROM enriched WHERE street IS NOT NULL AND postcode IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT county) > 1
"""

_DIR_KEYS = f"SELECT DISTINCT {_KEY.format(c='postcode')} AS k FROM postcode_directory"

POSTCODE_COVERAGE_BY_COUNTY_SQL = f"""
WITH staged AS ({STAGED_SALES_SQL}),
s AS (
  SELECT county, {_KEY.format(c='postcode')} IN ({_DIR_KEYS}) AND length({_KEY.format(c='postcode')}) > 0 AS hit
  FROM staged
)
SELECT county, count(*) AS sales, count(*) FILTER (WHERE hit) AS matched,
  count(*) - count(*) FILTER (WHERE hit) AS unmatched,
  count(*) FILTER (WHERE hit) / count(*) AS matched_share
FROM s GROUP BY county
"""

SALES_IN_TERMINATED_POSTCODES_SQL = f"""
WITH staged AS ({STAGED_SALES_SQL})
SELECT s.transaction_id, s.postcode, d.postcode AS directory_postcode, s.sale_date, d.terminated
FROM staged s JOIN postcode_directory d ON {_KEY.format(c='d.postcode')} = {_KEY.format(c='s.postcode')}
WHERE d.terminated IS NOT NULL AND d.terminated < s.sale_date
"""

CHECK_STAGED_NOT_NULL_SQL = f"""
WITH staged AS ({STAGED_SALES_SQL}),
c AS (
  SELECT count(*) FILTER (WHERE transaction_id IS NULL) AS a, count(*) FILTER (WHERE sale_price_gbp IS NULL) AS b,
    count(*) FILTER (WHERE sale_date IS NULL) AS d
  FROM staged
)
SELECT 'transaction_id' AS column_name, a AS failures, CASE WHEN a = 0 THEN 'pass' ELSE 'fail' END AS status FROM c
UNION ALL SELECT 'sale_price_gbp', b, CASE WHEN b = 0 THEN 'pass' ELSE 'fail' END FROM c
UNION ALL SELECT 'sale_date', d, CASE WHEN d = 0 THEN 'pass' ELSE 'fail' END FROM c
"""

CHECK_STAGED_UNIQUE_IDS_SQL = f"""
WITH staged AS ({STAGED_SALES_SQL})
SELECT transaction_id, count(*) AS occurrences FROM staged
WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""

CHECK_RAW_ACCEPTED_CODES_SQL = """
SELECT column_name, value, count(*) AS rows FROM (
  SELECT 'property_type' AS column_name, property_type AS value FROM price_paid
    WHERE property_type NOT IN ('D', 'S', 'T', 'F', 'O')
  UNION ALL SELECT 'old_new', old_new FROM price_paid WHERE old_new NOT IN ('Y', 'N')
  UNION ALL SELECT 'duration', duration FROM price_paid WHERE duration NOT IN ('F', 'L')
  UNION ALL SELECT 'ppd_category', ppd_category FROM price_paid WHERE ppd_category NOT IN ('A', 'B')
  UNION ALL SELECT 'record_status', record_status FROM price_paid WHERE record_status NOT IN ('A', 'C', 'D')
) GROUP BY ALL
"""

CHECK_TRANSACTION_RULES_SQL = f"""
WITH t AS ({TRANSACTIONS_SQL}),
c AS (
  SELECT
    count(*) FILTER (WHERE NOT (sale_year >= 1995)) AS year_min,
    count(*) FILTER (WHERE NOT (sale_year <= 2030)) AS year_max,
    count(*) FILTER (WHERE NOT (sale_month BETWEEN 1 AND 12)) AS month_range,
    count(*) FILTER (WHERE NOT (sale_price_gbp > 0)) AS price_positive,
    count(*) FILTER (WHERE price_band = 'Under £100k' AND NOT (sale_price_gbp >= 0 AND sale_price_gbp < 100000)) AS b1,
    count(*) FILTER (WHERE price_band = '£100k–£250k' AND NOT (sale_price_gbp >= 100000 AND sale_price_gbp < 250000)) AS b2,
    count(*) FILTER (WHERE price_band = '£250k–£500k' AND NOT (sale_price_gbp >= 250000 AND sale_price_gbp < 500000)) AS b3,
    count(*) FILTER (WHERE price_band = '£500k–£1m' AND NOT (sale_price_gbp >= 500000 AND sale_price_gbp < 1000000)) AS b4,
    count(*) FILTER (WHERE price_band = 'Over £1m' AND NOT (sale_price_gbp >= 1000000)) AS b5,
    count(*) FILTER (WHERE NOT (is_london = (county = 'GREATER LONDON'))) AS london_flag,
    count(*) FILTER (WHERE NOT (is_new_build = (build_status = 'New Build'))) AS new_build_flag
  FROM t
),
u AS (
  UNPIVOT c ON year_min, year_max, month_range, price_positive, b1, b2, b3, b4, b5, london_flag, new_build_flag
  INTO NAME rule VALUE failures
)
SELECT CASE rule WHEN 'b1' THEN 'band_under_100k' WHEN 'b2' THEN 'band_100k_250k' WHEN 'b3' THEN 'band_250k_500k'
    WHEN 'b4' THEN 'band_500k_1m' WHEN 'b5' THEN 'band_over_1m' ELSE rule END AS rule,
  failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM u
"""

CHECK_STREET_YEARLY_KEY_REPEATS_SQL = f"""
WITH syp AS ({STREET_YEARLY_PRICES_SQL})
SELECT sale_year, street, postcode_sector, count(*) AS rows FROM syp GROUP BY ALL HAVING count(*) > 1
"""

_ALL_RAW = ("transaction_id, price, transfer_date, postcode, property_type, old_new, duration, paon, saon, "
            "street, locality, town, district, county, ppd_category, record_status")

DUPLICATE_RECORD_REPORT_SQL = f"""
SELECT {_ALL_RAW}, count(*) AS copies FROM price_paid GROUP BY ALL HAVING count(*) > 1
"""

CHANGE_RECORD_AUDIT_SQL = f"""
WITH d AS (SELECT {_ALL_RAW}, count(*) AS n FROM price_paid GROUP BY ALL)
SELECT transaction_id, CAST(sum(n) AS BIGINT) AS rows,
  CAST(coalesce(sum(n) FILTER (WHERE record_status = 'A'), 0) AS BIGINT) AS a_rows,
  CAST(coalesce(sum(n) FILTER (WHERE record_status = 'C'), 0) AS BIGINT) AS c_rows,
  CAST(coalesce(sum(n) FILTER (WHERE record_status = 'D'), 0) AS BIGINT) AS d_rows,
  CAST(coalesce(sum(n) FILTER (WHERE record_status IS NULL), 0) AS BIGINT) AS null_status_rows,
  count(*) AS distinct_rows
FROM d GROUP BY transaction_id HAVING sum(n) > 1
"""
