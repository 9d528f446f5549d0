-- The lowest SKU that each SKU reaches through shared listings.
WITH RECURSIVE alphabet AS (
    SELECT 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS capitals
),
listings AS (
    SELECT DISTINCT sku,
        [translate(trim(part, ' '), capitals, lower(capitals)) FOR part IN parts] AS listing
    FROM (
        SELECT sku, [brand, product_name] AS parts, (FROM alphabet) AS capitals FROM catalog_rows
        UNION ALL
        SELECT sku, [brand_name, product_name], (FROM alphabet)
        FROM dim_product
        JOIN dim_brand USING (brand_id)
    )
    WHERE NOT list_contains(listing, '')
),
reached(sku, other) AS (
    SELECT sku, sku FROM (SELECT sku FROM catalog_rows UNION SELECT sku FROM dim_product)
    UNION
    SELECT reached.sku, there.sku
    FROM reached
    JOIN listings AS here ON here.sku = reached.other
    JOIN listings AS there USING (listing)
)
SELECT sku, min(other) AS group_sku, count(*) AS group_size FROM reached GROUP BY sku
