-- Each product's latest fact and its age.
WITH latest AS (
    SELECT *, (max(date_id) OVER () - date_id)::INT AS days_stale
    FROM fact_price_history
    QUALIFY date_id = max(date_id) OVER (PARTITION BY product_id)
)
SELECT sku, product_name, date_id, price, in_stock, on_sale, days_stale
FROM dim_product
LEFT JOIN latest USING (product_id)
