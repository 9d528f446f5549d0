-- Whether each product has a fact in the last 30 days.
SELECT sku, max(date_id) AS last_seen, dim_product.is_active AS was_active,
    coalesce(last_seen > (SELECT max(date_id) - 30 FROM fact_price_history), false) AS is_active
FROM dim_product
LEFT JOIN fact_price_history USING (product_id)
GROUP BY sku, dim_product.is_active
