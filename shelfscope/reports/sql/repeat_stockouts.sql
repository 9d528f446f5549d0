-- The products with two or more outages.
WITH facts AS (
    SELECT *
    FROM fact_price_history
    JOIN dim_product USING (product_id)
    JOIN dim_brand USING (brand_id)
),
numbered AS (
    SELECT *, count_if(in_stock) OVER history AS island, lead(1) OVER history IS NULL AS is_last
    FROM facts
    WINDOW history AS (PARTITION BY product_id ORDER BY date_id)
),
spells AS (
    SELECT sku, brand_name, count(*) AS days, min(date_id) AS began, bool_or(is_last) AS is_open
    FROM numbered
    WHERE NOT in_stock
    GROUP BY sku, brand_name, island
)
SELECT sku, brand_name, count(*) AS outages, sum(days)::BIGINT AS days_out,
    max(days) AS longest_outage, max(began) AS last_outage_start, bool_or(is_open) AS out_now
FROM spells
GROUP BY ALL
HAVING count(*) >= 2
