-- The first row of each SKU in the catalog files without a fault.
WITH split AS (
    SELECT seq, file_name, line,
        [
            if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)
        ] AS fields
    FROM catalog_lines
    WHERE line <> ''
),
headed AS (
    SELECT *, first(fields) OVER file AS names, row_number() OVER file = 1 AS is_header
    FROM split
    WINDOW file AS (PARTITION BY file_name ORDER BY seq)
),
checked AS (
    SELECT seq, file_name, line, is_header,
        fields[-list_position(list_reverse(names), 'sku')] AS sku,
        fields[-list_position(list_reverse(names), 'product_name')] AS product_name,
        fields[-list_position(list_reverse(names), 'brand')] AS brand,
        fields[-list_position(list_reverse(names), 'category')] AS category,
        fields[-list_position(list_reverse(names), 'subcategory')] AS subcategory,
        fields[-list_position(list_reverse(names), 'list_price')] AS list_price,
        fields[-list_position(list_reverse(names), 'first_seen')] AS first_seen,
        CASE
            WHEN NOT list_has_all(names, [
                'sku', 'product_name', 'brand', 'category', 'subcategory', 'list_price',
                'first_seen'
            ]) THEN if(is_header, 'missing_column', NULL)
            WHEN is_header THEN NULL
            WHEN len(fields) <> len(names) THEN 'field_count'
            WHEN NOT regexp_full_match(list_price, '([+-]?(\d{1,8}(\.\d*)?|\.\d+))?')
                OR (list_price <> '' AND try_cast(list_price AS DECIMAL(10, 2)) IS NULL)
                THEN 'bad_price'
            WHEN strftime(try_strptime(first_seen, '%Y-%m-%d'), '%Y-%m-%d')
                IS DISTINCT FROM first_seen THEN 'bad_date'
        END AS reason
    FROM headed
),
records AS (
    SELECT seq, sku, product_name, brand, category, subcategory,
        try_cast(list_price AS DECIMAL(10, 2)) AS list_price,
        try_cast(first_seen AS DATE) AS first_seen
    FROM checked
    QUALIFY count(reason) OVER (PARTITION BY file_name) = 0 AND NOT is_header
)
SELECT sku, product_name, brand AS brand_name, category, subcategory, list_price, first_seen,
    true AS is_active
FROM records
QUALIFY row_number() OVER (PARTITION BY sku ORDER BY seq) = 1
