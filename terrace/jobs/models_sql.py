"""Plain SQL statements of the repeat-sales jobs, for DuckDB."""

from terrace.jobs.changes_sql import CURRENT_SALES_SNAPSHOT_SQL

ADDRESSED_SALES = f"""
snap AS ({CURRENT_SALES_SNAPSHOT_SQL}),
s AS (
  SELECT paon, saon, street, upper(regexp_replace(postcode, '\\s', '', 'g')) AS postcode_key,
    transaction_id, CAST(substr(transfer_date, 1, 10) AS DATE) AS sale_date, price, county
  FROM snap
  WHERE price IS NOT NULL AND trim(paon) <> '' AND trim(street) <> '' AND trim(postcode) <> ''
)
"""

REPEAT_SALES_PAIRS_SQL = f"""
WITH {ADDRESSED_SALES},
l AS (
  SELECT *,
    lag(transaction_id) OVER w AS p_id, lag(sale_date) OVER w AS p_date, lag(price) OVER w AS p_price
  FROM s
  WINDOW w AS (PARTITION BY paon, saon, street, postcode_key ORDER BY sale_date, transaction_id, price, county NULLS FIRST)
)
SELECT p_id AS first_transaction_id, transaction_id AS second_transaction_id, p_date AS first_date,
  sale_date AS second_date, p_price AS first_price_gbp, price AS second_price_gbp,
  CAST(sale_date - p_date AS INTEGER) AS days_held,
  CASE WHEN sale_date - p_date = 0 THEN NULL
       ELSE pow(CAST(price AS DOUBLE) / p_price, 365.25 / (sale_date - p_date)) - 1 END AS annual_growth
FROM l WHERE p_date IS NOT NULL
"""

ADDRESS_SALE_HISTORY_SQL = f"""
WITH {ADDRESSED_SALES}
SELECT paon, saon, street, postcode_key, CAST(count(*) AS INTEGER) AS sales,
  list(transaction_id ORDER BY sale_date, transaction_id, price) AS transaction_ids,
  list(sale_date ORDER BY sale_date, transaction_id, price) AS sale_dates,
  list(price ORDER BY sale_date, transaction_id, price) AS prices_gbp
FROM s GROUP BY paon, saon, street, postcode_key HAVING count(*) >= 2
"""

REPEAT_SALES_PAIRS_WITH_COUNTY_SQL = REPEAT_SALES_PAIRS_SQL.replace(
    "FROM l WHERE p_date IS NOT NULL", ", county FROM l WHERE p_date IS NOT NULL"
)
