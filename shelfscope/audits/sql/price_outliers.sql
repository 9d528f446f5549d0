-- The facts below half or above twice their product's median.
WITH facts AS (
    SELECT *
    FROM fact_price_history
    JOIN dim_product USING (product_id)
)
SELECT sku, date_id, price, on_sale, middle::DOUBLE AS median_price
FROM (SELECT *, median(price::DECIMAL(14, 3)) OVER (PARTITION BY sku) AS middle FROM facts)
WHERE middle > 0 AND (2 * price < middle OR price > 2 * middle)
