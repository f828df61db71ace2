-- Every shopper column in one long table: info, describe, missing values, value counts, bins.
SELECT 'info' AS section, 'customer_id' AS "column", 'non_null' AS item, CAST(count(*) FILTER (WHERE NOT (customer_id IS NULL)) AS DOUBLE) AS value FROM shoppers
UNION ALL
SELECT 'nulls_by_column', 'customer_id', 'num_rows_missing', CAST(count(*) FILTER (WHERE (customer_id IS NULL)) AS DOUBLE) FROM shoppers
UNION ALL
SELECT 'nulls_by_column', 'customer_id', 'percent_rows_missing', 100.0 * count(*) FILTER (WHERE (customer_id IS NULL)) / count(*) FROM shoppers
UNION ALL
SELECT 'info' AS section, 'gender' AS "column", 'non_null' AS item, CAST(count(*) FILTER (WHERE NOT (gender IS NULL)) AS DOUBLE) AS value FROM shoppers
UNION ALL
SELECT 'nulls_by_column', 'gender', 'num_rows_missing', CAST(count(*) FILTER (WHERE (gender IS NULL)) AS DOUBLE) FROM shoppers
UNION ALL
SELECT 'nulls_by_column', 'gender', 'percent_rows_missing', 100.0 * count(*) FILTER (WHERE (gender IS NULL)) / count(*) FROM shoppers
UNION ALL
SELECT 'info' AS section, 'age' AS "column", 'non_null' AS item, CAST(count(*) FILTER (WHERE NOT (age IS NULL)) AS DOUBLE) AS value FROM shoppers
UNION ALL
SELECT 'nulls_by_column', 'age', 'num_rows_missing', CAST(count(*) FILTER (WHERE (age IS NULL)) AS DOUBLE) FROM shoppers
UNION ALL
SELECT 'nulls_by_column', 'age', 'percent_rows_missing', 100.0 * count(*) FILTER (WHERE (age IS NULL)) / count(*) FROM shoppers
UNION ALL
SELECT 'info' AS section, 'annual_income' AS "column", 'non_null' AS item, CAST(count(*) FILTER (WHERE NOT (annual_income IS NULL OR isnan(annual_income))) AS DOUBLE) AS value FROM shoppers
UNION ALL
SELECT 'nulls_by_column', 'annual_income', 'num_rows_missing', CAST(count(*) FILTER (WHERE (annual_income IS NULL OR isnan(annual_income))) AS DOUBLE) FROM shoppers
UNION ALL
SELECT 'nulls_by_column', 'annual_income', 'percent_rows_missing', 100.0 * count(*) FILTER (WHERE (annual_income IS NULL OR isnan(annual_income))) / count(*) FROM shoppers
UNION ALL
SELECT 'info' AS section, 'spending_score' AS "column", 'non_null' AS item, CAST(count(*) FILTER (WHERE NOT (spending_score IS NULL)) AS DOUBLE) AS value FROM shoppers
UNION ALL
SELECT 'nulls_by_column', 'spending_score', 'num_rows_missing', CAST(count(*) FILTER (WHERE (spending_score IS NULL)) AS DOUBLE) FROM shoppers
UNION ALL
SELECT 'nulls_by_column', 'spending_score', 'percent_rows_missing', 100.0 * count(*) FILTER (WHERE (spending_score IS NULL)) / count(*) FROM shoppers
UNION ALL
SELECT 'describe', 'age', 'count', CAST(count(CAST(age AS DOUBLE)) AS DOUBLE) FROM shoppers
UNION ALL
SELECT 'describe', 'age', 'mean', avg(CAST(age AS DOUBLE)) FROM shoppers
UNION ALL
SELECT 'describe', 'age', 'std', stddev_samp(CAST(age AS DOUBLE)) FROM shoppers
UNION ALL
SELECT 'describe', 'age', 'min', min(CAST(age AS DOUBLE)) FROM shoppers
UNION ALL
SELECT 'describe', 'age', '25%', quantile_cont(CAST(age AS DOUBLE), 0.25) FROM shoppers
UNION ALL
SELECT 'describe', 'age', '50%', quantile_cont(CAST(age AS DOUBLE), 0.5) FROM shoppers
UNION ALL
SELECT 'describe', 'age', '75%', quantile_cont(CAST(age AS DOUBLE), 0.75) FROM shoppers
UNION ALL
SELECT 'describe', 'age', 'max', max(CAST(age AS DOUBLE)) FROM shoppers
UNION ALL
SELECT 'describe', 'annual_income', 'count', CAST(count(CAST((CASE WHEN isnan(annual_income) THEN NULL ELSE annual_income END) AS DOUBLE)) AS DOUBLE) FROM shoppers
UNION ALL
SELECT 'describe', 'annual_income', 'mean', avg(CAST((CASE WHEN isnan(annual_income) THEN NULL ELSE annual_income END) AS DOUBLE)) FROM shoppers
UNION ALL
SELECT 'describe', 'annual_income', 'std', stddev_samp(CAST((CASE WHEN isnan(annual_income) THEN NULL ELSE annual_income END) AS DOUBLE)) FROM shoppers
UNION ALL
SELECT 'describe', 'annual_income', 'min', min(CAST((CASE WHEN isnan(annual_income) THEN NULL ELSE annual_income END) AS DOUBLE)) FROM shoppers
UNION ALL
SELECT 'describe', 'annual_income', '25%', quantile_cont(CAST((CASE WHEN isnan(annual_income) THEN NULL ELSE annual_income END) AS DOUBLE), 0.25) FROM shoppers
UNION ALL
SELECT 'describe', 'annual_income', '50%', quantile_cont(CAST((CASE WHEN isnan(annual_income) THEN NULL ELSE annual_income END) AS DOUBLE), 0.5) FROM shoppers
UNION ALL
SELECT 'describe', 'annual_income', '75%', quantile_cont(CAST((CASE WHEN isnan(annual_income) THEN NULL ELSE annual_income END) AS DOUBLE), 0.75) FROM shoppers
UNION ALL
SELECT 'describe', 'annual_income', 'max', max(CAST((CASE WHEN isnan(annual_income) THEN NULL ELSE annual_income END) AS DOUBLE)) FROM shoppers
UNION ALL
SELECT 'describe', 'spending_score', 'count', CAST(count(CAST(spending_score AS DOUBLE)) AS DOUBLE) FROM shoppers
UNION ALL
SELECT 'describe', 'spending_score', 'mean', avg(CAST(spending_score AS DOUBLE)) FROM shoppers
UNION ALL
SELECT 'describe', 'spending_score', 'std', stddev_samp(CAST(spending_score AS DOUBLE)) FROM shoppers
UNION ALL
SELECT 'describe', 'spending_score', 'min', min(CAST(spending_score AS DOUBLE)) FROM shoppers
UNION ALL
SELECT 'describe', 'spending_score', '25%', quantile_cont(CAST(spending_score AS DOUBLE), 0.25) FROM shoppers
UNION ALL
SELECT 'describe', 'spending_score', '50%', quantile_cont(CAST(spending_score AS DOUBLE), 0.5) FROM shoppers
UNION ALL
SELECT 'describe', 'spending_score', '75%', quantile_cont(CAST(spending_score AS DOUBLE), 0.75) FROM shoppers
UNION ALL
SELECT 'describe', 'spending_score', 'max', max(CAST(spending_score AS DOUBLE)) FROM shoppers
UNION ALL
SELECT 'nulls_by_row', CAST(NULL AS VARCHAR), CAST(k AS VARCHAR), CAST(count(*) AS DOUBLE) FROM (SELECT CAST((customer_id IS NULL) AS INTEGER) + CAST((gender IS NULL) AS INTEGER) + CAST((age IS NULL) AS INTEGER) + CAST((annual_income IS NULL OR isnan(annual_income)) AS INTEGER) + CAST((spending_score IS NULL) AS INTEGER) AS k FROM shoppers) GROUP BY k
UNION ALL
SELECT 'value_counts', 'gender', gender, CAST(count(*) AS DOUBLE) FROM shoppers WHERE gender IS NOT NULL GROUP BY gender
UNION ALL
SELECT 'bins', 'age', CAST(g.i AS VARCHAR), CAST(coalesce(n.c, 0) AS DOUBLE)
FROM (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST(age AS DOUBLE)) AS lo0, max(CAST(age AS DOUBLE)) AS hi0 FROM shoppers) WHERE lo0 IS NOT NULL) e
CROSS JOIN range(1, 11) g(i)
LEFT JOIN (SELECT 1 + CASE WHEN CAST(age AS DOUBLE) > a + 1 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(age AS DOUBLE) > a + 2 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(age AS DOUBLE) > a + 3 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(age AS DOUBLE) > a + 4 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(age AS DOUBLE) > a + 5 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(age AS DOUBLE) > a + 6 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(age AS DOUBLE) > a + 7 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(age AS DOUBLE) > a + 8 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(age AS DOUBLE) > a + 9 * ((b - a) / 10) THEN 1 ELSE 0 END AS bin, count(*) AS c FROM shoppers, (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST(age AS DOUBLE)) AS lo0, max(CAST(age AS DOUBLE)) AS hi0 FROM shoppers) WHERE lo0 IS NOT NULL) e2 WHERE CAST(age AS DOUBLE) IS NOT NULL GROUP BY 1) n ON n.bin = g.i
UNION ALL
SELECT 'bins', 'annual_income', CAST(g.i AS VARCHAR), CAST(coalesce(n.c, 0) AS DOUBLE)
FROM (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST((CASE WHEN isnan(annual_income) THEN NULL ELSE annual_income END) AS DOUBLE)) AS lo0, max(CAST((CASE WHEN isnan(annual_income) THEN NULL ELSE annual_income END) AS DOUBLE)) AS hi0 FROM shoppers) WHERE lo0 IS NOT NULL) e
CROSS JOIN range(1, 11) g(i)
LEFT JOIN (SELECT 1 + CASE WHEN CAST((CASE WHEN isnan(annual_income) THEN NULL ELSE annual_income END) AS DOUBLE) > a + 1 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(annual_income) THEN NULL ELSE annual_income END) AS DOUBLE) > a + 2 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(annual_income) THEN NULL ELSE annual_income END) AS DOUBLE) > a + 3 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(annual_income) THEN NULL ELSE annual_income END) AS DOUBLE) > a + 4 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(annual_income) THEN NULL ELSE annual_income END) AS DOUBLE) > a + 5 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(annual_income) THEN NULL ELSE annual_income END) AS DOUBLE) > a + 6 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(annual_income) THEN NULL ELSE annual_income END) AS DOUBLE) > a + 7 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(annual_income) THEN NULL ELSE annual_income END) AS DOUBLE) > a + 8 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(annual_income) THEN NULL ELSE annual_income END) AS DOUBLE) > a + 9 * ((b - a) / 10) THEN 1 ELSE 0 END AS bin, count(*) AS c FROM shoppers, (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST((CASE WHEN isnan(annual_income) THEN NULL ELSE annual_income END) AS DOUBLE)) AS lo0, max(CAST((CASE WHEN isnan(annual_income) THEN NULL ELSE annual_income END) AS DOUBLE)) AS hi0 FROM shoppers) WHERE lo0 IS NOT NULL) e2 WHERE CAST((CASE WHEN isnan(annual_income) THEN NULL ELSE annual_income END) AS DOUBLE) IS NOT NULL GROUP BY 1) n ON n.bin = g.i
UNION ALL
SELECT 'bins', 'spending_score', CAST(g.i AS VARCHAR), CAST(coalesce(n.c, 0) AS DOUBLE)
FROM (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST(spending_score AS DOUBLE)) AS lo0, max(CAST(spending_score AS DOUBLE)) AS hi0 FROM shoppers) WHERE lo0 IS NOT NULL) e
CROSS JOIN range(1, 11) g(i)
LEFT JOIN (SELECT 1 + CASE WHEN CAST(spending_score AS DOUBLE) > a + 1 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(spending_score AS DOUBLE) > a + 2 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(spending_score AS DOUBLE) > a + 3 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(spending_score AS DOUBLE) > a + 4 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(spending_score AS DOUBLE) > a + 5 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(spending_score AS DOUBLE) > a + 6 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(spending_score AS DOUBLE) > a + 7 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(spending_score AS DOUBLE) > a + 8 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(spending_score AS DOUBLE) > a + 9 * ((b - a) / 10) THEN 1 ELSE 0 END AS bin, count(*) AS c FROM shoppers, (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST(spending_score AS DOUBLE)) AS lo0, max(CAST(spending_score AS DOUBLE)) AS hi0 FROM shoppers) WHERE lo0 IS NOT NULL) e2 WHERE CAST(spending_score AS DOUBLE) IS NOT NULL GROUP BY 1) n ON n.bin = g.i
