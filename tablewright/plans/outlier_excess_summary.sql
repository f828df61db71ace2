-- Summary of the positive upper-outlier excesses of each shopper measure.
WITH qs AS (
SELECT 'age' AS col, quantile_cont(age, 0.25) AS q1, quantile_cont(age, 0.75) AS q3 FROM shoppers
UNION ALL
SELECT 'annual_income' AS col, quantile_cont((CASE WHEN isnan(annual_income) THEN NULL ELSE annual_income END), 0.25) AS q1, quantile_cont((CASE WHEN isnan(annual_income) THEN NULL ELSE annual_income END), 0.75) AS q3 FROM shoppers
UNION ALL
SELECT 'spending_score' AS col, quantile_cont(spending_score, 0.25) AS q1, quantile_cont(spending_score, 0.75) AS q3 FROM shoppers
),
scored AS (SELECT *, CASE WHEN age IS NULL THEN NULL ELSE greatest(CAST(age AS DOUBLE) - (SELECT q3 + 1.5 * (q3 - q1) FROM qs WHERE col = 'age'), 0.0) END AS age_upper_outliers, CASE WHEN (CASE WHEN isnan(annual_income) THEN NULL ELSE annual_income END) IS NULL THEN NULL ELSE greatest(CAST((CASE WHEN isnan(annual_income) THEN NULL ELSE annual_income END) AS DOUBLE) - (SELECT q3 + 1.5 * (q3 - q1) FROM qs WHERE col = 'annual_income'), 0.0) END AS annual_income_upper_outliers, CASE WHEN spending_score IS NULL THEN NULL ELSE greatest(CAST(spending_score AS DOUBLE) - (SELECT q3 + 1.5 * (q3 - q1) FROM qs WHERE col = 'spending_score'), 0.0) END AS spending_score_upper_outliers FROM shoppers)
SELECT 'age_upper_outliers' AS "column", CAST(count(age_upper_outliers) FILTER (WHERE age_upper_outliers > 0) AS BIGINT) AS count,
  avg(age_upper_outliers) FILTER (WHERE age_upper_outliers > 0) AS mean, stddev_samp(age_upper_outliers) FILTER (WHERE age_upper_outliers > 0) AS std,
  min(age_upper_outliers) FILTER (WHERE age_upper_outliers > 0) AS min, quantile_cont(age_upper_outliers, 0.25) FILTER (WHERE age_upper_outliers > 0) AS q25,
  quantile_cont(age_upper_outliers, 0.5) FILTER (WHERE age_upper_outliers > 0) AS q50, quantile_cont(age_upper_outliers, 0.75) FILTER (WHERE age_upper_outliers > 0) AS q75,
  max(age_upper_outliers) FILTER (WHERE age_upper_outliers > 0) AS max FROM scored
UNION ALL
SELECT 'annual_income_upper_outliers' AS "column", CAST(count(annual_income_upper_outliers) FILTER (WHERE annual_income_upper_outliers > 0) AS BIGINT) AS count,
  avg(annual_income_upper_outliers) FILTER (WHERE annual_income_upper_outliers > 0) AS mean, stddev_samp(annual_income_upper_outliers) FILTER (WHERE annual_income_upper_outliers > 0) AS std,
  min(annual_income_upper_outliers) FILTER (WHERE annual_income_upper_outliers > 0) AS min, quantile_cont(annual_income_upper_outliers, 0.25) FILTER (WHERE annual_income_upper_outliers > 0) AS q25,
  quantile_cont(annual_income_upper_outliers, 0.5) FILTER (WHERE annual_income_upper_outliers > 0) AS q50, quantile_cont(annual_income_upper_outliers, 0.75) FILTER (WHERE annual_income_upper_outliers > 0) AS q75,
  max(annual_income_upper_outliers) FILTER (WHERE annual_income_upper_outliers > 0) AS max FROM scored
UNION ALL
SELECT 'spending_score_upper_outliers' AS "column", CAST(count(spending_score_upper_outliers) FILTER (WHERE spending_score_upper_outliers > 0) AS BIGINT) AS count,
  avg(spending_score_upper_outliers) FILTER (WHERE spending_score_upper_outliers > 0) AS mean, stddev_samp(spending_score_upper_outliers) FILTER (WHERE spending_score_upper_outliers > 0) AS std,
  min(spending_score_upper_outliers) FILTER (WHERE spending_score_upper_outliers > 0) AS min, quantile_cont(spending_score_upper_outliers, 0.25) FILTER (WHERE spending_score_upper_outliers > 0) AS q25,
  quantile_cont(spending_score_upper_outliers, 0.5) FILTER (WHERE spending_score_upper_outliers > 0) AS q50, quantile_cont(spending_score_upper_outliers, 0.75) FILTER (WHERE spending_score_upper_outliers > 0) AS q75,
  max(spending_score_upper_outliers) FILTER (WHERE spending_score_upper_outliers > 0) AS max FROM scored
