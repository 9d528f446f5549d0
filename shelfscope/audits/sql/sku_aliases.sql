-- The unknown SKUs that differ from just one stored SKU in spaces, case or leading zeros.
WITH skipped AS (
    SELECT *, ltrim(translate(
        trim(sku, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ), '0') AS plain
    FROM observations
    ANTI JOIN dim_product USING (sku)
),
stored AS (
    SELECT sku AS stored_sku, ltrim(translate(
        trim(sku, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ), '0') AS plain
    FROM dim_product
    QUALIFY count(*) OVER (PARTITION BY plain) = 1
)
SELECT sku, stored_sku, count(*) AS readings, max(date_id) AS last_date
FROM skipped
JOIN stored USING (plain)
WHERE plain <> ''
GROUP BY ALL
