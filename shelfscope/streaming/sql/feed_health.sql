-- The retailer's responses per UTC hour and outcome.
WITH classed AS (
    SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start,
        CASE
            WHEN status IS NULL THEN 'no_status'
            WHEN status >= 400 THEN 'http_error'
            WHEN body IS NULL OR NOT json_valid(body) THEN 'bad_json'
            WHEN json_type(body) <> 'OBJECT' THEN 'bad_json'
            WHEN coalesce(json_array_length(body, '$.products'), 0) = 0 THEN 'no_product'
            WHEN (body ->> '$.products[0].salePrice') IS NULL THEN 'no_price'
            ELSE 'usable'
        END AS class
    FROM (SELECT DISTINCT * FROM price_responses)
)
SELECT hour_start, count(*) AS responses,
    count(*) FILTER (class = 'no_status') AS no_status,
    count(*) FILTER (class = 'http_error') AS http_error,
    count(*) FILTER (class = 'bad_json') AS bad_json,
    count(*) FILTER (class = 'no_product') AS no_product,
    count(*) FILTER (class = 'no_price') AS no_price,
    count(*) FILTER (class = 'usable') AS usable
FROM classed
GROUP BY hour_start
