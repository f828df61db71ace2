-- Exact interpolated quartiles of floor area, assessed value and lot size.
SELECT 'calculatedfinishedsquarefeet' AS "column", CAST(count((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END)) AS BIGINT) AS n, quantile_cont((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END), 0.25) AS q25, quantile_cont((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END), 0.5) AS q50, quantile_cont((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END), 0.75) AS q75 FROM property_records
UNION ALL
SELECT 'taxvaluedollarcnt' AS "column", CAST(count((CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END)) AS BIGINT) AS n, quantile_cont((CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END), 0.25) AS q25, quantile_cont((CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END), 0.5) AS q50, quantile_cont((CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END), 0.75) AS q75 FROM property_records
UNION ALL
SELECT 'lotsizesquarefeet' AS "column", CAST(count((CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END)) AS BIGINT) AS n, quantile_cont((CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END), 0.25) AS q25, quantile_cont((CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END), 0.5) AS q50, quantile_cont((CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END), 0.75) AS q75 FROM property_records
