-- Property records inside the interquartile fences of six measures.
WITH qs AS (
SELECT 'bedroomcnt' AS col, quantile_cont((CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END), 0.25) AS q1, quantile_cont((CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END), 0.75) AS q3 FROM property_records
UNION ALL
SELECT 'bathroomcnt' AS col, quantile_cont((CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END), 0.25) AS q1, quantile_cont((CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END), 0.75) AS q3 FROM property_records
UNION ALL
SELECT 'calculatedfinishedsquarefeet' AS col, quantile_cont((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END), 0.25) AS q1, quantile_cont((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END), 0.75) AS q3 FROM property_records
UNION ALL
SELECT 'lotsizesquarefeet' AS col, quantile_cont((CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END), 0.25) AS q1, quantile_cont((CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END), 0.75) AS q3 FROM property_records
UNION ALL
SELECT 'taxvaluedollarcnt' AS col, quantile_cont((CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END), 0.25) AS q1, quantile_cont((CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END), 0.75) AS q3 FROM property_records
UNION ALL
SELECT 'taxamount' AS col, quantile_cont((CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END), 0.25) AS q1, quantile_cont((CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END), 0.75) AS q3 FROM property_records
)
SELECT id, parcelid, fips, regionidcounty, airconditioningtypeid, architecturalstyletypeid, basementsqft, bathroomcnt, bedroomcnt, buildingclasstypeid, buildingqualitytypeid, calculatedbathnbr, decktypeid, calculatedfinishedsquarefeet, finishedsquarefeet12, finishedsquarefeet15, finishedsquarefeet50, fireplacecnt, fullbathcnt, garagecarcnt, garagetotalsqft, hashottuborspa, heatingorsystemtypeid, latitude, longitude, lotsizesquarefeet, poolcnt, poolsizesum, propertycountylandusecode, propertylandusetypeid, propertyzoningdesc, rawcensustractandblock, regionidcity, regionidneighborhood, regionidzip, roomcnt, storytypeid, threequarterbathnbr, typeconstructiontypeid, unitcnt, yardbuildingsqft17, yearbuilt, numberofstories, fireplaceflag, structuretaxvaluedollarcnt, taxvaluedollarcnt, assessmentyear, landtaxvaluedollarcnt, taxamount, taxdelinquencyflag, taxdelinquencyyear, censustractandblock FROM property_records WHERE NOT (coalesce((CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END) < (SELECT q1 - 1.5 * (q3 - q1) FROM qs WHERE col = 'bedroomcnt') OR (CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END) > (SELECT q3 + 1.5 * (q3 - q1) FROM qs WHERE col = 'bedroomcnt'), false)
 OR coalesce((CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END) < (SELECT q1 - 1.5 * (q3 - q1) FROM qs WHERE col = 'bathroomcnt') OR (CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END) > (SELECT q3 + 1.5 * (q3 - q1) FROM qs WHERE col = 'bathroomcnt'), false)
 OR coalesce((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END) < (SELECT q1 - 1.5 * (q3 - q1) FROM qs WHERE col = 'calculatedfinishedsquarefeet') OR (CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END) > (SELECT q3 + 1.5 * (q3 - q1) FROM qs WHERE col = 'calculatedfinishedsquarefeet'), false)
 OR coalesce((CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END) < (SELECT q1 - 1.5 * (q3 - q1) FROM qs WHERE col = 'lotsizesquarefeet') OR (CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END) > (SELECT q3 + 1.5 * (q3 - q1) FROM qs WHERE col = 'lotsizesquarefeet'), false)
 OR coalesce((CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END) < (SELECT q1 - 1.5 * (q3 - q1) FROM qs WHERE col = 'taxvaluedollarcnt') OR (CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END) > (SELECT q3 + 1.5 * (q3 - q1) FROM qs WHERE col = 'taxvaluedollarcnt'), false)
 OR coalesce((CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END) < (SELECT q1 - 1.5 * (q3 - q1) FROM qs WHERE col = 'taxamount') OR (CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END) > (SELECT q3 + 1.5 * (q3 - q1) FROM qs WHERE col = 'taxamount'), false))
