-- What each run of the feed does.
WITH runs AS (
    SELECT * FROM ingest_runs WHERE source_mode = 'feed'
),
readings AS (
    SELECT * FROM observations SEMI JOIN runs USING (run_id)
),
known AS (
    SELECT * FROM readings JOIN dim_product USING (sku)
),
refused AS (
    SELECT DISTINCT run_id FROM known WHERE price IS NULL
),
added AS (
    SELECT * REPLACE (coalesce(in_stock, false) AS in_stock, coalesce(on_sale, false) AS on_sale)
    FROM known
    ANTI JOIN refused USING (run_id)
    ANTI JOIN fact_price_history USING (product_id, date_id)
    QUALIFY row_number() OVER (PARTITION BY sku, date_id ORDER BY run_id, seq) = 1
),
outcomes AS (
    SELECT run_id, run_date, source_mode,
        CASE
            WHEN run_id IN (FROM refused) THEN 'refused'
            ELSE 'loaded'
        END AS status,
        (SELECT count(*) FROM added WHERE added.run_id = runs.run_id) AS inserted,
        (
            SELECT count(*)
            FROM readings
            ANTI JOIN dim_product USING (sku)
            ANTI JOIN refused USING (run_id)
            WHERE readings.run_id = runs.run_id
        ) AS skipped
    FROM runs
)
SELECT * EXCLUDE (source_mode) FROM outcomes
