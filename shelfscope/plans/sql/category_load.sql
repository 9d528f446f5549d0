-- The stored and the new category pairs, without their keys.
SELECT category, subcategory, false AS is_new FROM dim_category
UNION
SELECT category, subcategory, true
FROM catalog_rows
ANTI JOIN dim_category USING (category, subcategory)
