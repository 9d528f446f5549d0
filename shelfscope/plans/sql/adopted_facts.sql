-- The stored facts and those of the feed's next day, with whatever their keys lead to.
WITH runs AS (
    SELECT run_id, run_date
    FROM ingest_runs
    WHERE source_mode = 'feed' AND run_date > ALL (SELECT date_id FROM fact_price_history)
    QUALIFY run_date = min(run_date) OVER ()
),
known AS (
    SELECT * FROM observations JOIN runs USING (run_id) JOIN dim_product USING (sku)
),
loaded AS (
    SELECT * FROM runs WHERE run_id NOT IN (SELECT run_id FROM known WHERE price IS NULL)
),
added AS (
    SELECT product_id, date_id, price, coalesce(in_stock, false) AS in_stock,
        coalesce(on_sale, false) AS on_sale
    FROM known
    SEMI JOIN loaded USING (run_id)
    ANTI JOIN fact_price_history USING (product_id, date_id)
    QUALIFY row_number() OVER (PARTITION BY product_id, date_id ORDER BY run_id, seq) = 1
),
dates AS (
    SELECT date_id FROM dim_date
    UNION
    SELECT run_date FROM loaded
    UNION
    SELECT date_id FROM known SEMI JOIN loaded USING (run_id)
)
SELECT product_id, date_id, price, in_stock, on_sale, sku, brand_name, category, subcategory,
    date_id IN (FROM dates) AS has_date_row, price_obs_id AS stored_obs_id
FROM (FROM fact_price_history UNION ALL BY NAME FROM added)
LEFT JOIN dim_product USING (product_id)
LEFT JOIN dim_brand USING (brand_id)
LEFT JOIN dim_category USING (category_id)
