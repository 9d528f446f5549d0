-- Every day of each product's history, with its latest fact by then.
WITH days AS (
    SELECT product_id,
        unnest(generate_series(min(date_id), max(date_id), INTERVAL 1 DAY))::DATE AS date_id
    FROM fact_price_history
    GROUP BY product_id
)
SELECT days.product_id, days.date_id, price, in_stock, on_sale,
    (days.date_id - facts.date_id)::INT AS days_carried
FROM days
ASOF JOIN fact_price_history AS facts
    ON facts.product_id = days.product_id AND facts.date_id <= days.date_id
