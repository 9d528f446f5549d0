-- The readings in the generic provider's responses.
WITH api_bodies AS (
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
SELECT DISTINCT seq, sku, date_id, price, in_stock, on_sale FROM api
