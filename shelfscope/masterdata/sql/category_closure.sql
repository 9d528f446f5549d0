-- Every ancestor and descendant among the category names, by breadth-first search.
WITH RECURSIVE pages AS (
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
edges AS (
    SELECT DISTINCT *
    FROM (SELECT unnest(path[:-2]) AS parent, unnest(path[2:]) AS child FROM hits)
    WHERE parent <> child
),
closure(ancestor, descendant, depth) USING KEY (ancestor, descendant) AS (
    SELECT parent, child, 1 FROM edges
    UNION ALL
    SELECT DISTINCT closure.ancestor, child, closure.depth + 1
    FROM closure
    JOIN edges ON parent = closure.descendant AND child <> closure.ancestor
    ANTI JOIN recurring.closure AS known
        ON known.ancestor = closure.ancestor AND known.descendant = child
)
SELECT * FROM closure
