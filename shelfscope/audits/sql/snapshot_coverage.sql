-- The products expected, observed and missing on every day.
WITH spans AS (
    SELECT min(date_id) AS began, max(date_id) AS ended FROM fact_price_history GROUP BY product_id
),
days AS (
    SELECT unnest(generate_series(min(began), max(ended), INTERVAL 1 DAY))::DATE AS today FROM spans
),
counted AS (
    SELECT today AS date_id,
        (SELECT count(*) FROM spans WHERE today BETWEEN began AND ended) AS expected,
        (SELECT count(*) FROM fact_price_history WHERE date_id = today) AS observed
    FROM days
)
SELECT *, expected - observed AS missing, date_id IN (SELECT date_id FROM dim_date) AS has_date_row
FROM counted
