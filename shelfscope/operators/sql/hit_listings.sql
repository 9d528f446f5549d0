-- The catalog columns of each priced hit.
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
)
SELECT term, seq, hit_position, sku,
    coalesce(name[:120], '') AS product_name,
    if(manufacturer <> '', manufacturer, 'Unknown') AS brand,
    coalesce(path[2], path[1], 'Sporting Goods') AS category,
    coalesce(path[-1], array_to_string(
        [upper(run[1]) || run[2:] FOR run IN regexp_extract_all(lower(term), '\pL+|\PL+')], ''
    ), '') AS subcategory,
    if(regular_price <> 0, regular_price, sale_price) AS list_price
FROM hits
WHERE sku <> '' AND sale_price <> 0
