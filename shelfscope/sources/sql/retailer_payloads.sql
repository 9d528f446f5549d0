-- The first product of each sound retailer response.
WITH retailer_bodies AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document
    FROM price_responses
    WHERE status < 400 AND json_type(document) = 'OBJECT'
),
retailer AS (
    SELECT seq, run_id, sku, date_id, fetched_at,
        (document ->> '$.products[0].salePrice')::DECIMAL(10, 2) AS price,
        (document ->> '$.products[0].onlineAvailability')::BOOLEAN AS in_stock,
        (document ->> '$.products[0].onSale')::BOOLEAN AS on_sale
    FROM retailer_bodies
    WHERE json_array_length(document, '$.products') > 0
)
SELECT DISTINCT seq, sku, date_id, price, in_stock, on_sale FROM retailer
