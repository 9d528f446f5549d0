-- The readings in both providers' responses.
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
)
SELECT 'retailer' AS source, seq, sku, date_id, price, in_stock, on_sale FROM retailer
UNION
SELECT 'api' AS source, seq, sku, date_id, price, in_stock, on_sale FROM api
