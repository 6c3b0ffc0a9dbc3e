"""Reference SQL (DuckDB dialect) stating what some queries return, written
independently of the Spark code (mostly as multiset counts over grouped raw
rows); the tests run both and compare.  Tables are read under their names."""

# Rows, distinct clients and surplus identical rows per delivered file.
PROFILE_DUPLICATES = """
SELECT file_name, CAST(sum(n) AS BIGINT) AS rows,
       CAST(count(DISTINCT id_cliente) AS BIGINT) AS clients,
       CAST(sum(n) - count(*) AS BIGINT) AS duplicate_rows
FROM (SELECT file_name, id_cliente, date, product, type, fund, amount, description, commercial_name,
             count(*) AS n
      FROM snapshot_movement GROUP BY ALL)
GROUP BY file_name
"""

# Rows that nested candidate keys fail to tell apart, per file.
PROFILE_CANDIDATE_KEYS = """
SELECT file_name, key_columns, CAST(sum(n - 1) AS BIGINT) AS surplus_rows FROM (
  SELECT file_name, 'id_cliente,date' AS key_columns, count(*) AS n
  FROM snapshot_movement GROUP BY file_name, id_cliente, date
  UNION ALL
  SELECT file_name, 'id_cliente,date,product', count(*)
  FROM snapshot_movement GROUP BY file_name, id_cliente, date, product
  UNION ALL
  SELECT file_name, 'id_cliente,date,product,fund', count(*)
  FROM snapshot_movement GROUP BY file_name, id_cliente, date, product, fund
  UNION ALL
  SELECT file_name, 'id_cliente,date,product,fund,type', count(*)
  FROM snapshot_movement GROUP BY file_name, id_cliente, date, product, fund, type)
GROUP BY file_name, key_columns
"""

# Frequency of every raw spelling of the categorical columns.
PROFILE_CATEGORIES = """
SELECT 'type' AS column_name, type AS value, count(*) AS rows FROM snapshot_movement GROUP BY type
UNION ALL SELECT 'fund', fund, count(*) FROM snapshot_movement GROUP BY fund
UNION ALL SELECT 'product', product, count(*) FROM snapshot_movement GROUP BY product
UNION ALL SELECT 'description', description, count(*) FROM snapshot_movement GROUP BY description
UNION ALL SELECT 'commercial_name', commercial_name, count(*) FROM snapshot_movement GROUP BY commercial_name
"""

# Shapes of the raw date text with counts and the smallest example.
PROFILE_PATTERNS = """
SELECT regexp_replace(date, '[0-9]', '9', 'g') AS pattern, count(*) AS rows, min(date) AS example
FROM snapshot_movement GROUP BY 1
"""

# Missing amount, description and commercial name per file, as delivered.
PROFILE_NULLS = """
SELECT file_name,
       count(*) FILTER (WHERE amount IS NULL) AS null_amount,
       count(*) FILTER (WHERE description IS NULL) AS null_description,
       count(*) FILTER (WHERE commercial_name IS NULL) AS null_commercial_name
FROM snapshot_movement GROUP BY file_name
"""

# Share of rows without a commercial name per file and raw product.
PROFILE_NULL_RATE = """
SELECT file_name, product, count(*) AS rows,
       CAST(count(*) FILTER (WHERE commercial_name IS NULL) AS DOUBLE) * 100.0 / CAST(count(*) AS DOUBLE) AS pct_null
FROM snapshot_movement GROUP BY file_name, product
"""

# Required raw columns each landed file does not declare.
REQUIRED_COLUMNS = """
SELECT file_name, missing_columns, len(missing_columns) = 0 AS complete FROM (
  SELECT file_name,
         list_filter(['id_cliente', 'date', 'product', 'type', 'fund', 'amount', 'description', 'commercial_name'],
                     lambda c: NOT list_contains(declared_columns, c)) AS missing_columns
  FROM landing_file)
"""

ORACLE_SQL: dict[str, str] = {
    "profile_duplicates": PROFILE_DUPLICATES,
    "profile_candidate_keys": PROFILE_CANDIDATE_KEYS,
    "profile_categories": PROFILE_CATEGORIES,
    "profile_patterns": PROFILE_PATTERNS,
    "profile_nulls": PROFILE_NULLS,
    "profile_null_rate": PROFILE_NULL_RATE,
    "required_columns": REQUIRED_COLUMNS,
}
