-- The fresh prices at least 10% below the previous fresh one.
WITH fresh AS (
    SELECT sku, date_id, price
    FROM (SELECT DISTINCT * FROM observations WHERE price > 0)
    SEMI JOIN dim_product USING (sku)
    QUALIFY coalesce(date_id > max(date_id) OVER (
        PARTITION BY sku ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
)
SELECT sku, date_id, price,
    lag(date_id) OVER history AS previous_date,
    lag(price) OVER history AS previous_price
FROM fresh
WINDOW history AS (PARTITION BY sku ORDER BY date_id)
QUALIFY price <= 0.9 * previous_price
