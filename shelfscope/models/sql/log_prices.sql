-- The observations of the regression behind the price index.
SELECT product_id, date_id, ln(price) AS log_price FROM fact_price_history WHERE price > 0
