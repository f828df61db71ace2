-- Shopper records with every field present.
SELECT * FROM shoppers WHERE NOT (customer_id IS NULL) AND NOT (gender IS NULL) AND NOT (age IS NULL) AND NOT (annual_income IS NULL OR isnan(annual_income)) AND NOT (spending_score IS NULL)
