-- The fact table.
SELECT price_obs_id, product_id, date_id, price, in_stock, on_sale FROM fact_price_history
