-- The facts that runs for past dates add, without their keys.
WITH runs AS (
    SELECT * FROM ingest_runs WHERE source_mode = 'feed'
        AND run_date < (started_at AT TIME ZONE 'UTC')::DATE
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
)
SELECT sku, date_id, price, in_stock, on_sale FROM added
