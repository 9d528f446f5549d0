-- What becomes of every row of each run, judged on its own.
WITH classed AS (
    SELECT run_id,
        CASE
            WHEN dim_product.product_id IS NULL THEN 'unknown_sku'
            WHEN observations.price IS NULL THEN 'null_price'
            WHEN price_obs_id IS NOT NULL THEN 'already_stored'
            WHEN row_number() OVER (
                PARTITION BY run_id, sku, date_id ORDER BY observations.price NULLS LAST
            ) > 1 THEN 'duplicates'
            ELSE 'insertable'
        END AS class
    FROM observations
    LEFT JOIN dim_product USING (sku)
    LEFT JOIN fact_price_history USING (product_id, date_id)
)
SELECT run_id, count(*) AS n_rows,
    count(*) FILTER (class = 'unknown_sku') AS unknown_sku,
    count(*) FILTER (class = 'null_price') AS null_price,
    count(*) FILTER (class = 'already_stored') AS already_stored,
    count(*) FILTER (class = 'duplicates') AS duplicates,
    count(*) FILTER (class = 'insertable') AS insertable,
    null_price > 0 AS refused
FROM classed
GROUP BY run_id
