-- Volatility and sale share per subcategory, against the whole catalog.
WITH facts AS (
    SELECT *
    FROM fact_price_history
    JOIN dim_product USING (product_id)
    JOIN dim_brand USING (brand_id)
    JOIN dim_category USING (category_id)
),
products AS (
    SELECT category, subcategory, sku, count(*) AS n, count_if(on_sale) AS sales,
        CASE WHEN avg(price) > 0 THEN 100 * stddev_samp(price) / avg(price) END AS volatility
    FROM facts
    GROUP BY ALL
)
SELECT category, subcategory,
    count(*) AS n_products,
    avg(volatility) AS avg_volatility_pct,
    100 * sum(sales) / sum(n) AS pct_on_sale,
    coalesce(
        avg_volatility_pct > (SELECT avg(volatility) FROM products)
        AND pct_on_sale > (SELECT 100 * sum(sales) / sum(n) FROM products),
        false
    ) AS flagged
FROM products
GROUP BY category, subcategory
