-- Shopper measures scaled to the training rows range, applied to every split.
WITH b AS (SELECT min(age) FILTER (WHERE customer_id % 25 < 14) AS age_lo, max(age) FILTER (WHERE customer_id % 25 < 14) AS age_hi, min((CASE WHEN isnan(annual_income) THEN NULL ELSE annual_income END)) FILTER (WHERE customer_id % 25 < 14) AS annual_income_lo, max((CASE WHEN isnan(annual_income) THEN NULL ELSE annual_income END)) FILTER (WHERE customer_id % 25 < 14) AS annual_income_hi, min(spending_score) FILTER (WHERE customer_id % 25 < 14) AS spending_score_lo, max(spending_score) FILTER (WHERE customer_id % 25 < 14) AS spending_score_hi FROM shoppers)
SELECT customer_id,
  CASE WHEN customer_id % 25 < 14 THEN 'train' WHEN customer_id % 25 < 20 THEN 'validate' ELSE 'test' END AS split,
  gender, (CAST(age AS DOUBLE) - age_lo) / CASE WHEN age_hi = age_lo THEN 1 ELSE age_hi - age_lo END AS age, (CAST((CASE WHEN isnan(annual_income) THEN NULL ELSE annual_income END) AS DOUBLE) - annual_income_lo) / CASE WHEN annual_income_hi = annual_income_lo THEN 1 ELSE annual_income_hi - annual_income_lo END AS annual_income, (CAST(spending_score AS DOUBLE) - spending_score_lo) / CASE WHEN spending_score_hi = spending_score_lo THEN 1 ELSE spending_score_hi - spending_score_lo END AS spending_score
FROM shoppers CROSS JOIN b
