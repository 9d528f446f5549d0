-- Readings, mean price and sale share per day of the feed.
WITH firsts AS (
    SELECT * REPLACE (coalesce(in_stock, false) AS in_stock, coalesce(on_sale, false) AS on_sale)
    FROM observations
    JOIN dim_product USING (sku)
    WHERE price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sku, date_id ORDER BY seq) = 1
)
SELECT date_id, count(*) AS observations,
    round(sum(price * 100)::DOUBLE / count(*)) / 100 AS avg_price,
    round(1000 * count_if(on_sale) / count(*)) / 10 AS pct_on_sale
FROM firsts
GROUP BY date_id
