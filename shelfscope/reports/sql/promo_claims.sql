-- Per brand, the sales that start below the lowest price of the 30 days before.
WITH facts AS (
    SELECT *
    FROM fact_price_history
    JOIN dim_product USING (product_id)
    JOIN dim_brand USING (brand_id)
),
starts AS (
    SELECT brand_name, product_id, date_id, price
    FROM facts
    WHERE price > 0
    WINDOW history AS (PARTITION BY product_id ORDER BY date_id)
    QUALIFY on_sale AND NOT lag(on_sale) OVER history AND date_id - lag(date_id) OVER history <= 30
),
judged AS (
    SELECT brand_name, price < (
        SELECT min(earlier.price)
        FROM fact_price_history AS earlier
        WHERE earlier.product_id = starts.product_id AND earlier.price > 0
            AND earlier.date_id BETWEEN starts.date_id - 30 AND starts.date_id - 1
    ) AS real_cut
    FROM starts
)
SELECT brand_name, count(*) AS sale_starts, count(*) FILTER (real_cut) AS real_cuts,
    100 * real_cuts / sale_starts AS real_cut_pct
FROM judged
GROUP BY brand_name
