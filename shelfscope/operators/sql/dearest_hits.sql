-- The 20 dearest hits of each search term.
WITH pages AS (
    SELECT DISTINCT seq, term, CASE WHEN json_valid(body) THEN body::JSON END AS document
    FROM search_responses
    WHERE status < 400
),
entries AS (
    SELECT term, seq, unnest(products) AS hit, generate_subscripts(products, 1) - 1 AS place
    FROM (SELECT *, json_extract(document, '$.products[*]') AS products FROM pages)
),
hits AS (
    SELECT term, seq, place::INT AS hit_position,
        hit ->> 'sku' AS sku,
        hit ->> 'name' AS name,
        (hit ->> 'salePrice')::DECIMAL(10, 2) AS sale_price,
        (hit ->> 'regularPrice')::DECIMAL(10, 2) AS regular_price,
        hit ->> 'manufacturer' AS manufacturer,
        [step FOR step IN json_extract_string(hit, '$.categoryPath[*].name') IF step <> ''] AS path
    FROM entries
),
dearest AS (
    SELECT *, (row_number() OVER (
        PARTITION BY term ORDER BY sale_price DESC NULLS LAST, seq, hit_position
    ))::INT AS hit_rank
    FROM hits
    QUALIFY hit_rank <= 20
)
SELECT term, hit_rank, seq, hit_position, sku, sale_price FROM dearest
