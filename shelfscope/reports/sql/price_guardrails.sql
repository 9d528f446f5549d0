-- Percentile limits from older prices, and the breaches of the last 30 days.
WITH facts AS (
    SELECT *
    FROM fact_price_history
    JOIN dim_product USING (product_id)
),
lists AS (
    SELECT sku,
        list(price ORDER BY price) FILTER (NOT is_recent) AS baseline,
        coalesce(list(price) FILTER (is_recent), []) AS recent
    FROM (
        SELECT *, date_id > (SELECT max(date_id) - 30 FROM fact_price_history) AS is_recent
        FROM facts
    )
    WHERE price > 0
    GROUP BY sku
)
SELECT sku,
    baseline[(len(baseline) * 5 + 99) // 100] AS floor_price,
    baseline[(len(baseline) * 95 + 99) // 100] AS ceiling_price,
    len(recent) AS recent_observations,
    len([price FOR price IN recent IF price < floor_price]) AS below_floor,
    len([price FOR price IN recent IF price > ceiling_price]) AS above_ceiling
FROM lists
WHERE len(baseline) > 0
