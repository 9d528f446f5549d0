-- The catalog rows with their stored brand and category keys.
SELECT catalog_rows.*, brand_id, category_id
FROM catalog_rows
JOIN dim_brand ON brand = brand_name
JOIN dim_category USING (category, subcategory)
