-- The SKUs on which the latest catalog and the stored products differ.
WITH listed AS (
    SELECT * FROM catalog_rows QUALIFY row_number() OVER (PARTITION BY sku ORDER BY seq) = 1
),
stored AS (
    SELECT *
    FROM dim_product
    LEFT JOIN dim_brand USING (brand_id)
    LEFT JOIN dim_category USING (category_id)
)
SELECT sku, 'changed' AS change,
    s.product_name <> l.product_name AS name_changed,
    s.brand_name IS DISTINCT FROM l.brand AS brand_changed,
    (s.category, s.subcategory) IS DISTINCT FROM (l.category, l.subcategory) AS category_changed,
    s.list_price IS DISTINCT FROM l.list_price AS price_changed,
    s.list_price AS stored_list_price,
    l.list_price AS catalog_list_price
FROM stored AS s
JOIN listed AS l USING (sku)
WHERE name_changed OR brand_changed OR category_changed OR price_changed
UNION ALL BY NAME
SELECT sku, 'added' AS change, list_price AS catalog_list_price
FROM listed
ANTI JOIN stored USING (sku)
UNION ALL BY NAME
SELECT sku, 'removed' AS change, list_price AS stored_list_price
FROM stored
ANTI JOIN listed USING (sku)
