-- The offers below half or above twice the last earlier positive price.
WITH offers AS (
    SELECT DISTINCT seq, sku, product_id, date_id, price
    FROM observations
    JOIN dim_product USING (sku)
    WHERE price IS NOT NULL
)
SELECT seq, sku, offers.date_id, offers.price,
    facts.date_id AS reference_date, facts.price AS reference_price
FROM offers
ASOF JOIN (FROM fact_price_history WHERE price > 0) AS facts
    ON facts.product_id = offers.product_id AND facts.date_id < offers.date_id
WHERE 2 * offers.price < facts.price OR offers.price > 2 * facts.price
