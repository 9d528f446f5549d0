-- The volatility report of a warehouse built from the catalog and the feed.
WITH products AS (
    SELECT sku, product_name
    FROM catalog_rows
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY seq) = 1
),
known AS (
    SELECT * FROM observations JOIN products USING (sku)
),
refused AS (
    SELECT DISTINCT run_id FROM known WHERE price IS NULL
),
added AS (
    SELECT * REPLACE (coalesce(in_stock, false) AS in_stock, coalesce(on_sale, false) AS on_sale)
    FROM known
    ANTI JOIN refused USING (run_id)
    QUALIFY row_number() OVER (PARTITION BY sku, date_id ORDER BY run_id, seq) = 1
),
volatility AS (
    SELECT sku, product_name,
        sum(price * 100)::DOUBLE / (100 * count(*)) AS mean,
        stddev_samp((price * 100)::DOUBLE) * (min(price) < max(price))::INT / 100 AS std,
        min(price)::DOUBLE AS min,
        max(price)::DOUBLE AS max,
        round_even(round(1000 * std / nullif(mean, 0), 8), 0) / 10 + 0 AS volatility_pct
    FROM added
    GROUP BY sku, product_name
)
SELECT * FROM volatility
