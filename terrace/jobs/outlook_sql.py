"""Plain SQL statements of what the outlook and release jobs return, for DuckDB."""

from terrace.jobs.analysis_sql import GEO_SALES_SQL, PRICE_HEAT_GRID_SQL
from terrace.jobs.changes_sql import CURRENT_SALES_SNAPSHOT_SQL
from terrace.jobs.models_sql import ADDRESSED_SALES
from terrace.jobs.marts_sql import (
    ENRICHED_SALES_SQL,
    MISSING_POSTCODE_SQL,
    NEWBUILD_PREMIUM_SQL,
    PRICE_TRENDS_SQL,
    STREET_YEARLY_PRICES_SQL,
)

GROWTH_GUIDE_BACKTEST_SQL = f"""
WITH s AS (SELECT * FROM ({ENRICHED_SALES_SQL}) WHERE district IS NOT NULL AND sale_price_gbp > 0),
nation AS (SELECT sale_year AS y, avg(sale_price_gbp) AS m FROM s GROUP BY ALL),
d AS (SELECT district, sale_year AS y, avg(sale_price_gbp) AS m FROM s GROUP BY ALL HAVING count(*) >= 20),
g AS (
  SELECT b.y, b.district, (b.m - a.m) / a.m * 100 AS past, (c.m - b.m) / b.m * 100 AS next,
    (SELECT (n1.m - n0.m) / n0.m * 100 FROM nation n0, nation n1 WHERE n0.y = b.y AND n1.y = b.y + 1) AS nat
  FROM d a, d b, d c
  WHERE a.district = b.district AND c.district = b.district AND a.y = b.y - 3 AND c.y = b.y + 1
),
r AS (SELECT *, row_number() OVER (PARTITION BY y ORDER BY past DESC, district) <= 10 AS pick FROM g)
SELECT y AS base_year, count(*) AS eligible, count(*) FILTER (pick) AS picks,
  avg(next) FILTER (pick) AS picks_next_growth_pct, avg(next) AS eligible_next_growth_pct,
  any_value(nat) AS national_next_growth_pct, count(*) FILTER (pick AND next > nat) AS picks_beating_nation
FROM r GROUP BY y
"""

_CURRENT_ENRICHED = ENRICHED_SALES_SQL.replace("FROM price_paid", f"FROM ({CURRENT_SALES_SNAPSHOT_SQL})")

NEW_BUILD_ESTATE_SQL = f"""
WITH s AS (
  SELECT *, row_number() OVER () AS id FROM (
    SELECT *, CASE WHEN length(trim(postcode)) > 2 THEN left(trim(postcode), length(trim(postcode)) - 2) END AS postcode_sector FROM ({_CURRENT_ENRICHED}))
  WHERE ppd_category = 'Standard' AND street IS NOT NULL AND postcode_sector IS NOT NULL AND sale_price_gbp > 0
),
f AS (SELECT street, postcode_sector, min(sale_year) AS first_year FROM s GROUP BY ALL),
e AS (
  SELECT street, postcode_sector, first_year FROM s JOIN f USING (street, postcode_sector)
  WHERE sale_year <= first_year + 1 GROUP BY ALL
  HAVING count(*) >= 5 AND count(*) FILTER (build_status = 'New Build') > count(*) / 2
),
b AS (
  SELECT district, property_type, sale_year, avg(sale_price_gbp) AS bench
  FROM s ANTI JOIN e USING (street, postcode_sector) WHERE build_status = 'Established' GROUP BY ALL
),
y AS (
  SELECT s.street, s.postcode_sector, first_year, s.sale_year, count(*) AS sales,
    count(*) FILTER (build_status = 'New Build') AS new_build_sales, avg((sale_price_gbp / bench - 1) * 100) AS premium_pct
  FROM s JOIN e USING (street, postcode_sector)
  LEFT JOIN b ON b.district = s.district AND b.property_type = s.property_type AND b.sale_year = s.sale_year
  GROUP BY ALL
)
SELECT y.*, y.premium_pct - z.premium_pct AS premium_change
FROM y JOIN y z ON z.street = y.street AND z.postcode_sector = y.postcode_sector AND z.sale_year = y.first_year
"""

HARMONISED_PLACES_SQL = f"""
WITH s AS (
  SELECT *, CASE WHEN length(trim(postcode)) > 2 THEN left(trim(postcode), length(trim(postcode)) - 2) END AS sector FROM ({ENRICHED_SALES_SQL})
),
p AS (
  SELECT street, sector, town_city AS t, district AS d, county AS c FROM s
  WHERE street IS NOT NULL AND sector IS NOT NULL AND t IS NOT NULL AND d IS NOT NULL AND c IS NOT NULL
  GROUP BY street, sector, town_city, district, county
  QUALIFY row_number() OVER (PARTITION BY street, sector ORDER BY count(*) DESC, t, d, c) = 1
)
SELECT s.* EXCLUDE (sector) REPLACE (
    coalesce(t, town_city) AS town_city, coalesce(d, s.district) AS district, coalesce(c, county) AS county,
    coalesce(c, county) = 'GREATER LONDON' AS is_london),
  t IS NOT NULL AND (t, d, c) IS DISTINCT FROM (s.town_city, s.district, s.county) AS place_changed
FROM s LEFT JOIN p ON p.street = s.street AND p.sector = s.sector
"""

PRICE_REVISION_SQL = f"""
WITH snap AS ({CURRENT_SALES_SNAPSHOT_SQL}),
rel AS (SELECT DISTINCT date_trunc('month', published)::DATE AS r FROM price_paid_updates),
points AS (SELECT r, row_number() OVER (ORDER BY r) AS k FROM rel UNION ALL SELECT NULL, 0),
latest AS (
  SELECT k, u.* FROM points JOIN price_paid_updates u ON date_trunc('month', u.published)::DATE <= r
  WHERE record_status IN ('A', 'C', 'D') QUALIFY row_number() OVER (PARTITION BY k, transaction_id ORDER BY seq DESC) = 1
),
state AS (
  SELECT k, county, transfer_date, price FROM points, snap
  WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.k = points.k AND l.transaction_id = snap.transaction_id)
  UNION ALL SELECT k, county, transfer_date, price FROM latest WHERE record_status <> 'D'
),
g AS (
  SELECT k, nullif(county, '') AS county, year(left(transfer_date, 10)::DATE)::INTEGER AS y,
    month(left(transfer_date, 10)::DATE)::INTEGER AS m, count(*) AS n, avg(price) AS mean
  FROM state GROUP BY ALL
),
both_sides AS (SELECT k, county, y, m FROM g UNION SELECT k + 1, county, y, m FROM g)
SELECT r AS release_month, x.county, x.y AS sale_year, x.m AS sale_month, coalesce(a.n, 0) AS sales, a.mean AS avg_price_gbp,
  coalesce(a.n, 0) - coalesce(b.n, 0) AS sales_revision, (a.mean - b.mean) / nullif(b.mean, 0) * 100 AS avg_price_revision_pct
FROM both_sides x JOIN points ON points.k = x.k AND r IS NOT NULL
LEFT JOIN g a ON a.k = x.k AND a.county IS NOT DISTINCT FROM x.county AND a.y = x.y AND a.m = x.m
LEFT JOIN g b ON b.k = x.k - 1 AND b.county IS NOT DISTINCT FROM x.county AND b.y = x.y AND b.m = x.m
"""

SORTED_REPORTS_SQL = f"""
SELECT 'street_yearly_prices' AS report, row_number() OVER (ORDER BY street NULLS FIRST, postcode_sector NULLS FIRST, county NULLS FIRST, sale_year) AS row_number,
  street, postcode_sector, county, NULL::VARCHAR AS property_type, NULL::VARCHAR AS missing_reason, sale_year
FROM ({STREET_YEARLY_PRICES_SQL})
UNION ALL
SELECT 'price_trends', row_number() OVER (ORDER BY street NULLS FIRST, postcode_sector NULLS FIRST, county NULLS FIRST, sale_year),
  street, postcode_sector, county, NULL, NULL, sale_year
FROM ({PRICE_TRENDS_SQL})
UNION ALL
SELECT 'newbuild_premium', row_number() OVER (ORDER BY street NULLS FIRST, postcode_sector NULLS FIRST, county NULLS FIRST, property_type NULLS FIRST, sale_year),
  street, postcode_sector, county, property_type, NULL, sale_year
FROM ({NEWBUILD_PREMIUM_SQL})
UNION ALL
SELECT 'missing_postcode', row_number() OVER (ORDER BY county NULLS FIRST, street NULLS FIRST, missing_reason NULLS FIRST),
  street, NULL, county, NULL, missing_reason, NULL
FROM ({MISSING_POSTCODE_SQL})
"""

COMPARABLE_SALES_SQL = f"""
WITH s AS (
  SELECT *, row_number() OVER () AS id FROM ({GEO_SALES_SQL.replace("FROM price_paid", f"FROM ({CURRENT_SALES_SNAPSHOT_SQL})")})
  WHERE ppd_category = 'Standard' AND sale_price_gbp IS NOT NULL AND property_type IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
),
c AS (
  SELECT a.id, count(*) AS comparables, quantile_disc(b.sale_price_gbp, 0.5)::BIGINT AS comparable_median_gbp
  FROM s a JOIN s b ON b.property_type = a.property_type AND a.sale_date - b.sale_date BETWEEN 1 AND 365
    AND abs(a.latitude - b.latitude) < 0.01
  WHERE 2 * 6371 * asin(sqrt(sin(radians(a.latitude - b.latitude) / 2) ** 2
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(a.longitude - b.longitude) / 2) ** 2)) <= 1
  GROUP BY a.id
)
SELECT transaction_id, sale_date, property_type, postcode, sale_price_gbp, coalesce(comparables, 0) AS comparables,
  comparable_median_gbp, sale_price_gbp / nullif(comparable_median_gbp, 0) AS ratio
FROM s LEFT JOIN c USING (id)
"""

PRICE_GROWTH_HOT_SPOTS_SQL = f"""
WITH y AS (SELECT * FROM ({PRICE_HEAT_GRID_SQL}) WHERE avg_price_gbp > 0),
g AS (
  SELECT cell_lat, cell_lon, (arg_max(avg_price_gbp, sale_year) / arg_min(avg_price_gbp, sale_year)) ** (1.0 / (max(sale_year) - min(sale_year))) - 1 AS growth
  FROM y GROUP BY ALL HAVING max(sale_year) > min(sale_year)
),
a AS (SELECT count(*) AS n, avg(growth) AS m, stddev_pop(growth) AS s FROM g),
h AS (
  SELECT g.cell_lat, g.cell_lon, any_value(g.growth) AS growth, count(*)::INTEGER AS k, avg(o.growth) AS mean
  FROM g JOIN g o ON abs(g.cell_lat - o.cell_lat) < 0.15 AND abs(g.cell_lon - o.cell_lon) < 0.15 GROUP BY ALL
),
z AS (SELECT h.*, CASE WHEN n > k AND s > 0 THEN (mean - m) / (s * sqrt((n - k) / (k * (n - 1)))) END AS z_score FROM h, a)
SELECT cell_lat, cell_lon, growth, k AS neighbourhood_cells, mean AS neighbourhood_growth, z_score,
  CASE WHEN z_score >= 1.96 THEN 'hot' WHEN z_score <= -1.96 THEN 'cold' ELSE 'none' END AS spot
FROM z
"""

HOME_HOLDING_TIMES_SQL = f"""
WITH {ADDRESSED_SALES},
h AS (
  SELECT nullif(county, '') AS county, lead(sale_date) OVER w AS until, coalesce(lead(sale_date) OVER w, (SELECT max(sale_date) FROM s)) - sale_date AS days
  FROM s WINDOW w AS (PARTITION BY paon, saon, street, postcode_key ORDER BY sale_date, transaction_id, price, county NULLS FIRST)
),
k AS (SELECT county, days, until IS NOT NULL AS ended FROM h WHERE days > 0),
steps AS (
  SELECT d.county, d.days, 1 - count(*) FILTER (k.ended AND k.days = d.days) / count(*) AS stay
  FROM (SELECT DISTINCT county, days FROM k) d JOIN k ON k.county IS NOT DISTINCT FROM d.county AND k.days >= d.days GROUP BY ALL
),
y AS (SELECT county, unnest(range(1, max(days) // 365 + 1))::INTEGER AS years_held FROM k GROUP BY county)
SELECT y.county, years_held,
  (SELECT count(*) FROM k WHERE k.county IS NOT DISTINCT FROM y.county AND days >= 365 * years_held) AS still_observed,
  (SELECT count(*) FROM k WHERE k.county IS NOT DISTINCT FROM y.county AND ended AND days <= 365 * years_held) AS resold,
  coalesce((SELECT product(stay) FROM steps t WHERE t.county IS NOT DISTINCT FROM y.county AND days <= 365 * years_held), 1) AS share_unsold
FROM y
"""
