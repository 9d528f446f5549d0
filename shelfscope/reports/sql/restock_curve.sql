-- Per brand, the share of outages still open after each number of days.
WITH facts AS (
    SELECT *
    FROM fact_price_history
    JOIN dim_product USING (product_id)
    JOIN dim_brand USING (brand_id)
),
outages AS (
    SELECT brand_name,
        min(date_id) FILTER (in_stock) OVER future AS back_on,
        (coalesce(back_on, max(date_id) OVER future) - date_id)::INT AS days_out
    FROM facts
    WINDOW history AS (PARTITION BY product_id ORDER BY date_id),
        future AS (history ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
    QUALIFY NOT in_stock AND lag(in_stock) OVER history
),
steps AS (
    SELECT brand_name, days_out,
        (
            SELECT count(*)
            FROM outages AS other
            WHERE other.brand_name = outages.brand_name AND other.days_out >= outages.days_out
        ) AS at_risk,
        count(*) AS restocked
    FROM outages
    WHERE back_on IS NOT NULL
    GROUP BY brand_name, days_out
)
SELECT *,
    product(1 - restocked / at_risk) OVER (PARTITION BY brand_name ORDER BY days_out) AS still_out
FROM steps
