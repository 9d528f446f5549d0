-- Each day of the last week for each product priced before it, with any actual price.
WITH facts AS (
    SELECT *
    FROM fact_price_history
    JOIN dim_product USING (product_id)
),
priced AS (
    SELECT *, (SELECT max(date_id) FROM fact_price_history) - date_id AS age
    FROM facts
    WHERE price > 0
),
days AS (
    SELECT DISTINCT sku, date_id + (age - unnest(range(7)))::INT AS date_id
    FROM priced
    WHERE age >= 7
)
SELECT sku, date_id, price AS actual_price FROM days LEFT JOIN priced USING (sku, date_id)
