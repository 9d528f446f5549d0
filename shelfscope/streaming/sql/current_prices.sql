-- The first reading of each SKU's latest day.
WITH firsts AS (
    SELECT * REPLACE (coalesce(in_stock, false) AS in_stock, coalesce(on_sale, false) AS on_sale)
    FROM observations
    JOIN dim_product USING (sku)
    WHERE price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sku, date_id ORDER BY seq) = 1
)
SELECT sku, date_id, price, in_stock, on_sale
FROM firsts
QUALIFY date_id = max(date_id) OVER (PARTITION BY sku)
