-- The run dates that the date dimension lacks, with their attributes.
SELECT DISTINCT run_date AS date_id,
    day(run_date)::INT AS day,
    month(run_date)::INT AS month,
    monthname(run_date) AS month_name,
    quarter(run_date)::INT AS quarter,
    year(run_date)::INT AS year,
    dayname(run_date) AS day_of_week,
    isodow(run_date) > 5 AS is_weekend
FROM ingest_runs
WHERE run_date NOT IN (SELECT date_id FROM dim_date)
