-- The product days with an offered price other than the one that is kept.
WITH offers AS (
    SELECT DISTINCT seq, sku, product_id, date_id, price
    FROM observations
    JOIN dim_product USING (sku)
    WHERE price IS NOT NULL
),
compared AS (
    SELECT sku, date_id, offers.price, facts.price IS NOT NULL AS was_stored,
        coalesce(facts.price, first(offers.price) OVER (PARTITION BY sku, date_id ORDER BY seq))
            AS kept_price
    FROM offers
    LEFT JOIN fact_price_history AS facts USING (product_id, date_id)
)
SELECT sku, date_id, kept_price, was_stored, count(*) AS conflicts,
    min(price) AS min_other_price, max(price) AS max_other_price
FROM compared
WHERE price <> kept_price
GROUP BY ALL
