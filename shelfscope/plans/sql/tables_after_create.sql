-- The sizes of the five tables, which are empty when new.
SELECT 'dim_brand' AS table_name, count(*) AS n_rows, 0::BIGINT AS n_rows_when_new
FROM dim_brand
UNION ALL
SELECT 'dim_category' AS table_name, count(*) AS n_rows, 0::BIGINT AS n_rows_when_new
FROM dim_category
UNION ALL
SELECT 'dim_product' AS table_name, count(*) AS n_rows, 0::BIGINT AS n_rows_when_new
FROM dim_product
UNION ALL
SELECT 'dim_date' AS table_name, count(*) AS n_rows, 0::BIGINT AS n_rows_when_new
FROM dim_date
UNION ALL
SELECT 'fact_price_history' AS table_name, count(*) AS n_rows, 0::BIGINT AS n_rows_when_new
FROM fact_price_history
