-- The facts of the last 14 days that follow a fact of the day before.
WITH facts AS (
    SELECT *
    FROM fact_price_history
    JOIN dim_product USING (product_id)
)
SELECT sku, date_id, NOT in_stock AS out_of_stock
FROM facts
WHERE date_id > (SELECT max(date_id) - 14 FROM fact_price_history)
    AND (product_id, date_id - 1) IN (SELECT (product_id, date_id) FROM facts)
