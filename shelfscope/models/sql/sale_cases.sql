-- The facts of the last 14 days with a positive price and list price.
WITH facts AS (
    SELECT *
    FROM fact_price_history
    JOIN dim_product USING (product_id)
)
SELECT sku, date_id, on_sale
FROM facts
WHERE price > 0 AND list_price > 0 AND date_id > (SELECT max(date_id) - 14 FROM fact_price_history)
