-- The outages that a fresh in-stock reading has ended.
WITH fresh AS (
    SELECT sku, date_id, coalesce(in_stock, false) AS in_stock
    FROM (SELECT DISTINCT * FROM observations)
    SEMI JOIN dim_product USING (sku)
    QUALIFY coalesce(date_id > max(date_id) OVER (
        PARTITION BY sku ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
)
SELECT gone.sku, min(gone.date_id) AS out_since, back.date_id AS restocked_on,
    (restocked_on - out_since)::INT AS days_out
FROM (FROM fresh WHERE NOT in_stock) AS gone
ASOF JOIN (FROM fresh WHERE in_stock) AS back ON back.sku = gone.sku AND back.date_id > gone.date_id
GROUP BY gone.sku, back.date_id
