-- The stock-out rate per brand in every seven-day period.
WITH firsts AS (
    SELECT * REPLACE (coalesce(in_stock, false) AS in_stock, coalesce(on_sale, false) AS on_sale)
    FROM observations
    JOIN dim_product USING (sku)
    WHERE price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sku, date_id ORDER BY seq) = 1
)
SELECT brand_name, date_id + ahead::INT AS period_end,
    count(*) AS observations,
    count(*) FILTER (NOT in_stock) AS out_of_stock,
    100 * out_of_stock / count(*) AS stockout_rate_pct
FROM (SELECT *, unnest(range(7)) AS ahead FROM firsts JOIN dim_brand USING (brand_id))
GROUP BY brand_name, period_end
