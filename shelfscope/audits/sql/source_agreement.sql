-- How the two providers compare on each day.
WITH retailer_bodies AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document
    FROM price_responses
    WHERE status < 400 AND json_type(document) = 'OBJECT'
),
retailer AS (
    SELECT seq, run_id, sku, date_id, fetched_at,
        (document ->> '$.products[0].salePrice')::DECIMAL(10, 2) AS price,
        coalesce((document ->> '$.products[0].onlineAvailability')::BOOLEAN, false) AS in_stock,
        coalesce((document ->> '$.products[0].onSale')::BOOLEAN, false) AS on_sale
    FROM retailer_bodies
    WHERE json_array_length(document, '$.products') > 0
),
api_bodies AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document
    FROM generic_responses
    WHERE status < 400 AND json_type(document) = 'OBJECT'
),
api AS (
    SELECT seq, run_id, sku, date_id, fetched_at,
        (document ->> '$.price')::DECIMAL(10, 2) AS price,
        coalesce((document ->> '$.availability') = 'InStock', false) AS in_stock,
        coalesce((document ->> '$.onSale')::BOOLEAN, false) AS on_sale
    FROM api_bodies
),
retailer_kept AS (
    SELECT *
    FROM retailer
    WHERE price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sku, date_id ORDER BY seq) = 1
),
api_kept AS (
    SELECT *
    FROM api
    WHERE price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sku, date_id ORDER BY seq) = 1
)
SELECT date_id,
    count(*) - count(a.price) AS retailer_only,
    count(*) - count(r.price) AS api_only,
    count(r.price - a.price) AS in_both,
    count(*) FILTER (r.price <> a.price) AS price_differs,
    count(*) FILTER (r.in_stock <> a.in_stock) AS stock_differs,
    max(abs(r.price - a.price)) AS max_price_gap
FROM retailer_kept AS r
FULL JOIN api_kept AS a USING (sku, date_id)
GROUP BY ALL
