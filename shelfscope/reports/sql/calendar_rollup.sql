-- Brand scorecards by year, quarter and month.
WITH facts AS (
    SELECT *
    FROM fact_price_history
    JOIN dim_product USING (product_id)
    JOIN dim_brand USING (brand_id)
    JOIN dim_date USING (date_id)
)
SELECT brand_name,
    CASE WHEN quarter IS NULL THEN 'year' WHEN month IS NULL THEN 'quarter' ELSE 'month' END
        AS level,
    year, quarter, month,
    count(DISTINCT sku) AS n_products,
    count(*) AS observations,
    avg(price) AS avg_price,
    avg(100 * on_sale::INT) AS pct_on_sale,
    avg(100 * (NOT in_stock)::INT) AS stockout_rate_pct
FROM facts
GROUP BY brand_name, year, ROLLUP (quarter, month)
