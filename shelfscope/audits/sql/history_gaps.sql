-- The missing days between facts, and how many of them the feed offers.
WITH facts AS (
    SELECT *
    FROM fact_price_history
    JOIN dim_product USING (product_id)
),
gaps AS (
    SELECT sku, date_id + 1 AS gap_start, lead(date_id) OVER history - 1 AS gap_end
    FROM facts
    WINDOW history AS (PARTITION BY product_id ORDER BY date_id)
    QUALIFY gap_start <= gap_end
)
SELECT gaps.sku, gap_start, gap_end, (gap_end - gap_start + 1)::INT AS gap_days,
    count(DISTINCT date_id) FILTER (price IS NOT NULL) AS fillable_days
FROM gaps
LEFT JOIN observations ON observations.sku = gaps.sku AND date_id BETWEEN gap_start AND gap_end
GROUP BY ALL
