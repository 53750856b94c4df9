-- Target rows written more than once.
SELECT order_id, customer_id, customer_name, city, amount, count(*) AS copies
FROM customer_order
GROUP BY ALL
HAVING count(*) >= 2
