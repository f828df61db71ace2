-- Per property record: floor area per room, structure value per square foot, tax rate, value per square foot.
SELECT id,
  CASE WHEN (bathroomcnt + bedroomcnt) = 0 OR isnan(bathroomcnt + bedroomcnt) OR isnan(calculatedfinishedsquarefeet) THEN NULL
       ELSE calculatedfinishedsquarefeet / (bathroomcnt + bedroomcnt) END AS openness,
  CASE WHEN (CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END) = 0 THEN NULL ELSE (CASE WHEN isnan(structuretaxvaluedollarcnt) THEN NULL ELSE structuretaxvaluedollarcnt END) / (CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END) END AS tax_per_sqft,
  CASE WHEN (CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END) = 0 THEN NULL ELSE (CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END) / (CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END) END AS est_tax_rate,
  CASE WHEN (CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END) = 0 THEN NULL ELSE (CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END) / (CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END) END AS val_per_sqft
FROM property_records
