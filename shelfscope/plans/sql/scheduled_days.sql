-- What the daily retailer job does on each calendar day.
WITH runs AS (
    SELECT run_id, run_date FROM ingest_runs WHERE source_mode = 'retailer'
),
responses AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document,
        coalesce(status < 400 AND json_type(document) = 'OBJECT', false) AS sound
    FROM price_responses JOIN runs USING (run_id)
),
readings AS (
    SELECT run_id, run_date, date_id, product_id, document ->> '$.products[0].salePrice' AS price
    FROM responses LEFT JOIN dim_product USING (sku)
    WHERE sound AND json_array_length(document, '$.products') > 0
),
refused AS (
    SELECT DISTINCT run_id, run_date FROM readings WHERE product_id IS NOT NULL AND price IS NULL
),
accepted AS (
    SELECT * FROM readings ANTI JOIN refused USING (run_id)
),
added AS (
    SELECT min(run_date) AS run_date
    FROM accepted ANTI JOIN fact_price_history USING (product_id, date_id)
    WHERE product_id IS NOT NULL
    GROUP BY product_id, date_id
),
days AS (
    SELECT unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS day
    FROM runs
),
counts AS (
    SELECT day AS run_date,
        (SELECT count(*) FROM runs WHERE runs.run_date = day) AS runs,
        (SELECT count(*) FROM refused WHERE refused.run_date = day) AS refused_runs,
        (SELECT count(*) FROM added WHERE added.run_date = day) AS inserted,
        (SELECT count(*) FROM accepted WHERE accepted.run_date = day AND product_id IS NULL)
            AS skipped,
        (SELECT count(DISTINCT sku) FROM responses WHERE responses.run_date = day AND NOT sound)
            AS failed_skus
    FROM days
)
SELECT *, (runs = 0 OR refused_runs > 0)::INT AS exit_code FROM counts
