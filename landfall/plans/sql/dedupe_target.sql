-- The target without exact duplicate rows.
SELECT DISTINCT order_id, customer_id, customer_name, city, amount FROM customer_order
