-- The requested product days without a usable answer or a stored fact.
WITH attempts AS (
    SELECT sku, date_id, fetched_at,
        CASE
            WHEN status IS NULL THEN 'no_status'
            WHEN status >= 400 THEN 'http_error'
            WHEN body IS NULL OR NOT json_valid(body) THEN 'bad_json'
            WHEN json_type(body) <> 'OBJECT' THEN 'bad_json'
            WHEN listed AND coalesce(json_array_length(body, '$.products'), 0) = 0
                THEN 'no_product'
            WHEN (body ->> if(listed, '$.products[0].salePrice', '$.price')) IS NULL
                THEN 'no_price'
        END AS problem
    FROM (
        SELECT true AS listed, * FROM price_responses
        UNION
        SELECT false, * FROM generic_responses
    )
)
SELECT sku, date_id, count(*) AS attempts,
    last(problem ORDER BY fetched_at, problem) AS last_outcome
FROM attempts
JOIN dim_product USING (sku)
ANTI JOIN fact_price_history USING (product_id, date_id)
GROUP BY ALL
HAVING count(problem) = count(*)
