-- The catalog's new SKUs with the readings that the feed holds for them.
WITH new_products AS (
    SELECT *
    FROM catalog_rows
    ANTI JOIN dim_product USING (sku)
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY seq) = 1
),
firsts AS (
    SELECT * REPLACE (coalesce(in_stock, false) AS in_stock, coalesce(on_sale, false) AS on_sale)
    FROM observations
    SEMI JOIN new_products USING (sku)
    WHERE price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sku, date_id ORDER BY seq) = 1
)
SELECT sku, product_name, count(date_id) AS recovered, min(date_id) AS first_date,
    max(date_id) AS last_date, last(price ORDER BY date_id) AS last_price
FROM new_products
LEFT JOIN firsts USING (sku)
GROUP BY ALL
