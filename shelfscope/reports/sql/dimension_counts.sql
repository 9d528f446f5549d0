-- The sizes of the catalog dimensions.
SELECT 'dim_brand' AS table_name, count(*) AS n_rows FROM dim_brand
UNION ALL
SELECT 'dim_category' AS table_name, count(*) AS n_rows FROM dim_category
UNION ALL
SELECT 'dim_product' AS table_name, count(*) AS n_rows FROM dim_product
