-- Positions of property records by zip, then assessed value from highest, then id.
SELECT id, regionidzip, taxvaluedollarcnt,
  row_number() OVER (ORDER BY regionidzip ASC NULLS LAST, (CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END) DESC NULLS LAST, id ASC) AS position
FROM property_records
