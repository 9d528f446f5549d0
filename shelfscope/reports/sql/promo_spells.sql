-- Every unbroken sale with the prices around it.
WITH facts AS (
    SELECT *
    FROM fact_price_history
    JOIN dim_product USING (product_id)
),
numbered AS (
    SELECT *, count_if(NOT on_sale) OVER history AS island,
        lag(price) OVER history AS previous_price, lead(price) OVER history AS next_price
    FROM facts
    WINDOW history AS (PARTITION BY product_id ORDER BY date_id)
)
SELECT sku, min(date_id) AS start_date, max(date_id) AS end_date, count(*) AS observations,
    min(price) AS min_price,
    first(previous_price ORDER BY date_id) AS price_before,
    last(next_price ORDER BY date_id) AS price_after,
    price_after >= price_before AS recovered
FROM numbered
WHERE on_sale
GROUP BY sku, island
