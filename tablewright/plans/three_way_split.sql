-- Shoppers split 56/24/20 by the seeded hash order of their ids.
WITH n AS (SELECT count(*) AS n FROM shoppers),
sizes AS (SELECT CAST(ceil(0.2 * n) AS BIGINT) AS t FROM n),
sizes2 AS (SELECT t, CAST(ceil(0.3 * (n - t)) AS BIGINT) AS v FROM sizes, n),
ranked AS (
SELECT customer_id, row_number() OVER (ORDER BY CAST(('0x' || substr(md5('514:' || CAST(customer_id AS VARCHAR)), 1, 15)) AS BIGINT), customer_id) - 1 AS r FROM shoppers
)
SELECT customer_id, CASE WHEN r < t THEN 'test' WHEN r < t + v THEN 'validate' ELSE 'train' END AS split
FROM ranked CROSS JOIN sizes2
