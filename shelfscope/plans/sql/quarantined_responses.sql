-- Every failed response with its reason.
WITH responses AS (
    SELECT 'search' AS source, seq, term AS request, status, body FROM search_responses
    UNION
    SELECT 'retailer', seq, sku, status, body FROM price_responses
    UNION
    SELECT 'api', seq, sku, status, body FROM generic_responses
)
SELECT source, seq, request, status,
    CASE
        WHEN status IS NULL THEN 'no_status'
        WHEN status >= 400 THEN 'http_error'
        WHEN body IS NULL OR NOT json_valid(body) THEN 'bad_json'
        WHEN json_type(body) <> 'OBJECT' THEN 'bad_json'
    END AS reason
FROM responses
WHERE reason IS NOT NULL
