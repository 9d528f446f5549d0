-- Markdowns from list price per subcategory, on sale and off.
WITH facts AS (
    SELECT *
    FROM fact_price_history
    JOIN dim_product USING (product_id)
    JOIN dim_category USING (category_id)
)
SELECT category, subcategory, on_sale,
    count(*) AS observations,
    count(*) FILTER (price < list_price) AS below_list,
    sum(list_price - price)::DECIMAL(20, 2) AS markdown_sum,
    100 * sum(list_price - price) / sum(list_price) AS discount_pct,
    max(100 * (list_price - price) / list_price) AS max_discount_pct
FROM facts
WHERE price > 0 AND list_price > 0
GROUP BY ALL
