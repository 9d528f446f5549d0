-- A least-squares line through each product's prices.
WITH facts AS (
    SELECT *
    FROM fact_price_history
    JOIN dim_product USING (product_id)
),
fits AS (
    SELECT sku, count(*) AS observations,
        regr_slope(price, day) AS slope, regr_intercept(price, day) AS fitted
    FROM (SELECT *, date_id - max(date_id) OVER (PARTITION BY sku) AS day FROM facts)
    GROUP BY sku
)
SELECT sku, observations,
    if(abs(slope) <= 1e-9, 0, slope) AS slope_per_day,
    if(abs(fitted) <= 1e-9, 0, fitted) AS fitted_last_price
FROM fits
WHERE observations >= 2
