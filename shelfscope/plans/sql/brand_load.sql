-- The stored and the new brands, without their keys.
SELECT brand_name, false AS is_new FROM dim_brand
UNION
SELECT brand, true FROM catalog_rows ANTI JOIN dim_brand ON brand = brand_name
