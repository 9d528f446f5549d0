-- The violations of every rule of the warehouse.
SELECT 'dim_brand' AS table_name, 'not_null' AS rule,
    name AS column_name, value AS violations
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM dim_brand)
    ON COLUMNS(*))
UNION ALL
SELECT 'dim_brand', 'unique', 'brand_id',
    count(*) - count(DISTINCT brand_id)
FROM dim_brand WHERE brand_id IS NOT NULL
UNION ALL
SELECT 'dim_brand', 'unique', 'brand_name',
    count(*) - count(DISTINCT brand_name)
FROM dim_brand WHERE brand_name IS NOT NULL
UNION ALL
SELECT 'dim_category' AS table_name, 'not_null' AS rule,
    name AS column_name, value AS violations
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM dim_category)
    ON COLUMNS(*))
UNION ALL
SELECT 'dim_category', 'unique', 'category_id',
    count(*) - count(DISTINCT category_id)
FROM dim_category WHERE category_id IS NOT NULL
UNION ALL
SELECT 'dim_category', 'unique', 'category,subcategory',
    count(*) - count(DISTINCT (category, subcategory))
FROM dim_category WHERE category IS NOT NULL AND subcategory IS NOT NULL
UNION ALL
SELECT 'dim_product' AS table_name, 'not_null' AS rule,
    name AS column_name, value AS violations
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (list_price))) FROM dim_product)
    ON COLUMNS(*))
UNION ALL
SELECT 'dim_product', 'unique', 'product_id',
    count(*) - count(DISTINCT product_id)
FROM dim_product WHERE product_id IS NOT NULL
UNION ALL
SELECT 'dim_product', 'unique', 'sku',
    count(*) - count(DISTINCT sku)
FROM dim_product WHERE sku IS NOT NULL
UNION ALL
SELECT 'dim_product', 'foreign_key', 'brand_id', count(brand_id)
FROM dim_product ANTI JOIN dim_brand USING (brand_id)
UNION ALL
SELECT 'dim_product', 'foreign_key', 'category_id', count(category_id)
FROM dim_product ANTI JOIN dim_category USING (category_id)
UNION ALL
SELECT 'dim_date' AS table_name, 'not_null' AS rule,
    name AS column_name, value AS violations
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM dim_date)
    ON COLUMNS(*))
UNION ALL
SELECT 'dim_date', 'unique', 'date_id',
    count(*) - count(DISTINCT date_id)
FROM dim_date WHERE date_id IS NOT NULL
UNION ALL
SELECT 'fact_price_history' AS table_name, 'not_null' AS rule,
    name AS column_name, value AS violations
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM fact_price_history)
    ON COLUMNS(*))
UNION ALL
SELECT 'fact_price_history', 'unique', 'price_obs_id',
    count(*) - count(DISTINCT price_obs_id)
FROM fact_price_history WHERE price_obs_id IS NOT NULL
UNION ALL
SELECT 'fact_price_history', 'unique', 'product_id,date_id',
    count(*) - count(DISTINCT (product_id, date_id))
FROM fact_price_history WHERE product_id IS NOT NULL AND date_id IS NOT NULL
UNION ALL
SELECT 'fact_price_history', 'foreign_key', 'product_id', count(product_id)
FROM fact_price_history ANTI JOIN dim_product USING (product_id)
UNION ALL
SELECT 'fact_price_history', 'foreign_key', 'date_id', count(date_id)
FROM fact_price_history ANTI JOIN dim_date USING (date_id)
