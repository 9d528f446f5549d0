-- Mean price and sale share per day, halves away from zero.
SELECT date_id,
    round(sum(price * 100)::DOUBLE / count(*)) / 100 AS avg_price,
    round(1000 * count_if(on_sale) / count(*)) / 10 AS pct_on_sale
FROM fact_price_history
GROUP BY ALL
ORDER BY ALL
