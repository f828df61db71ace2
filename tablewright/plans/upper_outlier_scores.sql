-- Each shopper with the distance of age, income and score above the upper interquartile fence.
WITH qs AS (
SELECT 'age' AS col, quantile_cont(age, 0.25) AS q1, quantile_cont(age, 0.75) AS q3 FROM shoppers
UNION ALL
SELECT 'annual_income' AS col, quantile_cont((CASE WHEN isnan(annual_income) THEN NULL ELSE annual_income END), 0.25) AS q1, quantile_cont((CASE WHEN isnan(annual_income) THEN NULL ELSE annual_income END), 0.75) AS q3 FROM shoppers
UNION ALL
SELECT 'spending_score' AS col, quantile_cont(spending_score, 0.25) AS q1, quantile_cont(spending_score, 0.75) AS q3 FROM shoppers
)
SELECT *, CASE WHEN age IS NULL THEN NULL ELSE greatest(CAST(age AS DOUBLE) - (SELECT q3 + 1.5 * (q3 - q1) FROM qs WHERE col = 'age'), 0.0) END AS age_upper_outliers, CASE WHEN (CASE WHEN isnan(annual_income) THEN NULL ELSE annual_income END) IS NULL THEN NULL ELSE greatest(CAST((CASE WHEN isnan(annual_income) THEN NULL ELSE annual_income END) AS DOUBLE) - (SELECT q3 + 1.5 * (q3 - q1) FROM qs WHERE col = 'annual_income'), 0.0) END AS annual_income_upper_outliers, CASE WHEN spending_score IS NULL THEN NULL ELSE greatest(CAST(spending_score AS DOUBLE) - (SELECT q3 + 1.5 * (q3 - q1) FROM qs WHERE col = 'spending_score'), 0.0) END AS spending_score_upper_outliers FROM shoppers
