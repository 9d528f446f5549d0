-- One row per product and unchanged state.
WITH changes AS (
    SELECT *, row_number() OVER history AS place, count(*) OVER (PARTITION BY product_id) AS n
    FROM fact_price_history
    WINDOW history AS (PARTITION BY product_id ORDER BY date_id)
    QUALIFY (price, in_stock, on_sale) IS DISTINCT FROM lag((price, in_stock, on_sale)) OVER history
)
SELECT product_id, date_id AS valid_from, lead(date_id) OVER history AS valid_to,
    price, in_stock, on_sale,
    coalesce(lead(place) OVER history, n + 1) - place AS observations
FROM changes
WINDOW history AS (PARTITION BY product_id ORDER BY date_id)
