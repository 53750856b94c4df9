-- Rows, distinct order ids and amount per city of the target as stored.
SELECT city, count(*) AS rows, count(DISTINCT order_id) AS order_ids,
       CAST(sum(amount) AS DECIMAL(38, 2)) AS amount_total
FROM customer_order
GROUP BY city
