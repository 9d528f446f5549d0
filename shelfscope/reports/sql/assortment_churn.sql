-- The products that entered and left each category in each week.
WITH facts AS (
    SELECT *
    FROM fact_price_history
    JOIN dim_product USING (product_id)
    JOIN dim_category USING (category_id)
),
marked AS (
    SELECT category, date_trunc('week', date_id)::DATE AS week_start,
        lag(1) OVER history IS NULL
            AND date_id > (SELECT min(date_id) FROM fact_price_history) AS is_entry,
        lead(1) OVER history IS NULL
            AND date_id <= (SELECT max(date_id) - 30 FROM fact_price_history) AS is_exit
    FROM facts
    WINDOW history AS (PARTITION BY product_id ORDER BY date_id)
)
SELECT category, week_start,
    count(*) FILTER (is_entry) AS entries, count(*) FILTER (is_exit) AS exits
FROM marked
WHERE is_entry OR is_exit
GROUP BY ALL
