-- How often a stocked product is out the next day, on sale and off.
WITH facts AS (
    SELECT *
    FROM fact_price_history
    JOIN dim_product USING (product_id)
    JOIN dim_brand USING (brand_id)
)
SELECT brand_name,
    count(*) FILTER (facts.on_sale) AS sale_days,
    avg(100 * (NOT next_day.in_stock)::INT) FILTER (facts.on_sale) AS sale_out_pct,
    count(*) FILTER (NOT facts.on_sale) AS regular_days,
    avg(100 * (NOT next_day.in_stock)::INT) FILTER (NOT facts.on_sale) AS regular_out_pct,
    sale_out_pct / nullif(regular_out_pct, 0) AS lift
FROM facts
JOIN fact_price_history AS next_day
    ON next_day.product_id = facts.product_id AND next_day.date_id = facts.date_id + 1
WHERE facts.in_stock
GROUP BY brand_name
