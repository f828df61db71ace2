-- Row and column counts with the mean and maximum floor area and assessed value.
SELECT CAST(count(*) AS BIGINT) AS row_count, CAST(52 AS INTEGER) AS column_count,
  avg((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END)) AS mean_area, max((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END)) AS max_area,
  avg((CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END)) AS mean_value, max((CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END)) AS max_value
FROM property_records
