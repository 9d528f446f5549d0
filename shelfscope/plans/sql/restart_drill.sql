-- Daily totals of the history after an unbroken load of the feed.
WITH known AS (
    SELECT * FROM observations JOIN dim_product USING (sku)
),
refused AS (
    SELECT DISTINCT run_id FROM known WHERE price IS NULL
),
added AS (
    SELECT * REPLACE (coalesce(in_stock, false) AS in_stock, coalesce(on_sale, false) AS on_sale)
    FROM known
    ANTI JOIN refused USING (run_id)
    ANTI JOIN fact_price_history USING (product_id, date_id)
    QUALIFY row_number() OVER (PARTITION BY sku, date_id ORDER BY run_id, seq) = 1
)
SELECT date_id, count(*) AS facts, count(DISTINCT product_id) AS products,
    sum(price)::DECIMAL(20, 2) AS price_sum,
    count(*) FILTER (NOT in_stock) AS out_of_stock,
    count(*) FILTER (on_sale) AS on_sale
FROM (FROM fact_price_history UNION ALL BY NAME FROM added)
GROUP BY date_id
