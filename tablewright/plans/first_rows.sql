-- The five shoppers with the smallest ids.
SELECT * FROM shoppers ORDER BY customer_id LIMIT 5
