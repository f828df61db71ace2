-- Rows missing each property column, as a count and a percentage.
SELECT 'id' AS "column", CAST(count(*) FILTER (WHERE (id IS NULL)) AS BIGINT) AS num_rows_missing, 100.0 * count(*) FILTER (WHERE (id IS NULL)) / count(*) AS percent_rows_missing FROM property_records
UNION ALL
SELECT 'parcelid' AS "column", CAST(count(*) FILTER (WHERE (parcelid IS NULL)) AS BIGINT) AS num_rows_missing, 100.0 * count(*) FILTER (WHERE (parcelid IS NULL)) / count(*) AS percent_rows_missing FROM property_records
UNION ALL
SELECT 'fips' AS "column", CAST(count(*) FILTER (WHERE (fips IS NULL)) AS BIGINT) AS num_rows_missing, 100.0 * count(*) FILTER (WHERE (fips IS NULL)) / count(*) AS percent_rows_missing FROM property_records
UNION ALL
SELECT 'regionidcounty' AS "column", CAST(count(*) FILTER (WHERE (regionidcounty IS NULL)) AS BIGINT) AS num_rows_missing, 100.0 * count(*) FILTER (WHERE (regionidcounty IS NULL)) / count(*) AS percent_rows_missing FROM property_records
UNION ALL
SELECT 'airconditioningtypeid' AS "column", CAST(count(*) FILTER (WHERE (airconditioningtypeid IS NULL)) AS BIGINT) AS num_rows_missing, 100.0 * count(*) FILTER (WHERE (airconditioningtypeid IS NULL)) / count(*) AS percent_rows_missing FROM property_records
UNION ALL
SELECT 'architecturalstyletypeid' AS "column", CAST(count(*) FILTER (WHERE (architecturalstyletypeid IS NULL)) AS BIGINT) AS num_rows_missing, 100.0 * count(*) FILTER (WHERE (architecturalstyletypeid IS NULL)) / count(*) AS percent_rows_missing FROM property_records
UNION ALL
SELECT 'basementsqft' AS "column", CAST(count(*) FILTER (WHERE (basementsqft IS NULL OR isnan(basementsqft))) AS BIGINT) AS num_rows_missing, 100.0 * count(*) FILTER (WHERE (basementsqft IS NULL OR isnan(basementsqft))) / count(*) AS percent_rows_missing FROM property_records
UNION ALL
SELECT 'bathroomcnt' AS "column", CAST(count(*) FILTER (WHERE (bathroomcnt IS NULL OR isnan(bathroomcnt))) AS BIGINT) AS num_rows_missing, 100.0 * count(*) FILTER (WHERE (bathroomcnt IS NULL OR isnan(bathroomcnt))) / count(*) AS percent_rows_missing FROM property_records
UNION ALL
SELECT 'bedroomcnt' AS "column", CAST(count(*) FILTER (WHERE (bedroomcnt IS NULL OR isnan(bedroomcnt))) AS BIGINT) AS num_rows_missing, 100.0 * count(*) FILTER (WHERE (bedroomcnt IS NULL OR isnan(bedroomcnt))) / count(*) AS percent_rows_missing FROM property_records
UNION ALL
SELECT 'buildingclasstypeid' AS "column", CAST(count(*) FILTER (WHERE (buildingclasstypeid IS NULL)) AS BIGINT) AS num_rows_missing, 100.0 * count(*) FILTER (WHERE (buildingclasstypeid IS NULL)) / count(*) AS percent_rows_missing FROM property_records
UNION ALL
SELECT 'buildingqualitytypeid' AS "column", CAST(count(*) FILTER (WHERE (buildingqualitytypeid IS NULL)) AS BIGINT) AS num_rows_missing, 100.0 * count(*) FILTER (WHERE (buildingqualitytypeid IS NULL)) / count(*) AS percent_rows_missing FROM property_records
UNION ALL
SELECT 'calculatedbathnbr' AS "column", CAST(count(*) FILTER (WHERE (calculatedbathnbr IS NULL OR isnan(calculatedbathnbr))) AS BIGINT) AS num_rows_missing, 100.0 * count(*) FILTER (WHERE (calculatedbathnbr IS NULL OR isnan(calculatedbathnbr))) / count(*) AS percent_rows_missing FROM property_records
UNION ALL
SELECT 'decktypeid' AS "column", CAST(count(*) FILTER (WHERE (decktypeid IS NULL)) AS BIGINT) AS num_rows_missing, 100.0 * count(*) FILTER (WHERE (decktypeid IS NULL)) / count(*) AS percent_rows_missing FROM property_records
UNION ALL
SELECT 'calculatedfinishedsquarefeet' AS "column", CAST(count(*) FILTER (WHERE (calculatedfinishedsquarefeet IS NULL OR isnan(calculatedfinishedsquarefeet))) AS BIGINT) AS num_rows_missing, 100.0 * count(*) FILTER (WHERE (calculatedfinishedsquarefeet IS NULL OR isnan(calculatedfinishedsquarefeet))) / count(*) AS percent_rows_missing FROM property_records
UNION ALL
SELECT 'finishedsquarefeet12' AS "column", CAST(count(*) FILTER (WHERE (finishedsquarefeet12 IS NULL OR isnan(finishedsquarefeet12))) AS BIGINT) AS num_rows_missing, 100.0 * count(*) FILTER (WHERE (finishedsquarefeet12 IS NULL OR isnan(finishedsquarefeet12))) / count(*) AS percent_rows_missing FROM property_records
UNION ALL
SELECT 'finishedsquarefeet15' AS "column", CAST(count(*) FILTER (WHERE (finishedsquarefeet15 IS NULL OR isnan(finishedsquarefeet15))) AS BIGINT) AS num_rows_missing, 100.0 * count(*) FILTER (WHERE (finishedsquarefeet15 IS NULL OR isnan(finishedsquarefeet15))) / count(*) AS percent_rows_missing FROM property_records
UNION ALL
SELECT 'finishedsquarefeet50' AS "column", CAST(count(*) FILTER (WHERE (finishedsquarefeet50 IS NULL OR isnan(finishedsquarefeet50))) AS BIGINT) AS num_rows_missing, 100.0 * count(*) FILTER (WHERE (finishedsquarefeet50 IS NULL OR isnan(finishedsquarefeet50))) / count(*) AS percent_rows_missing FROM property_records
UNION ALL
SELECT 'fireplacecnt' AS "column", CAST(count(*) FILTER (WHERE (fireplacecnt IS NULL OR isnan(fireplacecnt))) AS BIGINT) AS num_rows_missing, 100.0 * count(*) FILTER (WHERE (fireplacecnt IS NULL OR isnan(fireplacecnt))) / count(*) AS percent_rows_missing FROM property_records
UNION ALL
SELECT 'fullbathcnt' AS "column", CAST(count(*) FILTER (WHERE (fullbathcnt IS NULL OR isnan(fullbathcnt))) AS BIGINT) AS num_rows_missing, 100.0 * count(*) FILTER (WHERE (fullbathcnt IS NULL OR isnan(fullbathcnt))) / count(*) AS percent_rows_missing FROM property_records
UNION ALL
SELECT 'garagecarcnt' AS "column", CAST(count(*) FILTER (WHERE (garagecarcnt IS NULL OR isnan(garagecarcnt))) AS BIGINT) AS num_rows_missing, 100.0 * count(*) FILTER (WHERE (garagecarcnt IS NULL OR isnan(garagecarcnt))) / count(*) AS percent_rows_missing FROM property_records
UNION ALL
SELECT 'garagetotalsqft' AS "column", CAST(count(*) FILTER (WHERE (garagetotalsqft IS NULL OR isnan(garagetotalsqft))) AS BIGINT) AS num_rows_missing, 100.0 * count(*) FILTER (WHERE (garagetotalsqft IS NULL OR isnan(garagetotalsqft))) / count(*) AS percent_rows_missing FROM property_records
UNION ALL
SELECT 'hashottuborspa' AS "column", CAST(count(*) FILTER (WHERE (hashottuborspa IS NULL)) AS BIGINT) AS num_rows_missing, 100.0 * count(*) FILTER (WHERE (hashottuborspa IS NULL)) / count(*) AS percent_rows_missing FROM property_records
UNION ALL
SELECT 'heatingorsystemtypeid' AS "column", CAST(count(*) FILTER (WHERE (heatingorsystemtypeid IS NULL)) AS BIGINT) AS num_rows_missing, 100.0 * count(*) FILTER (WHERE (heatingorsystemtypeid IS NULL)) / count(*) AS percent_rows_missing FROM property_records
UNION ALL
SELECT 'latitude' AS "column", CAST(count(*) FILTER (WHERE (latitude IS NULL OR isnan(latitude))) AS BIGINT) AS num_rows_missing, 100.0 * count(*) FILTER (WHERE (latitude IS NULL OR isnan(latitude))) / count(*) AS percent_rows_missing FROM property_records
UNION ALL
SELECT 'longitude' AS "column", CAST(count(*) FILTER (WHERE (longitude IS NULL OR isnan(longitude))) AS BIGINT) AS num_rows_missing, 100.0 * count(*) FILTER (WHERE (longitude IS NULL OR isnan(longitude))) / count(*) AS percent_rows_missing FROM property_records
UNION ALL
SELECT 'lotsizesquarefeet' AS "column", CAST(count(*) FILTER (WHERE (lotsizesquarefeet IS NULL OR isnan(lotsizesquarefeet))) AS BIGINT) AS num_rows_missing, 100.0 * count(*) FILTER (WHERE (lotsizesquarefeet IS NULL OR isnan(lotsizesquarefeet))) / count(*) AS percent_rows_missing FROM property_records
UNION ALL
SELECT 'poolcnt' AS "column", CAST(count(*) FILTER (WHERE (poolcnt IS NULL OR isnan(poolcnt))) AS BIGINT) AS num_rows_missing, 100.0 * count(*) FILTER (WHERE (poolcnt IS NULL OR isnan(poolcnt))) / count(*) AS percent_rows_missing FROM property_records
UNION ALL
SELECT 'poolsizesum' AS "column", CAST(count(*) FILTER (WHERE (poolsizesum IS NULL OR isnan(poolsizesum))) AS BIGINT) AS num_rows_missing, 100.0 * count(*) FILTER (WHERE (poolsizesum IS NULL OR isnan(poolsizesum))) / count(*) AS percent_rows_missing FROM property_records
UNION ALL
SELECT 'propertycountylandusecode' AS "column", CAST(count(*) FILTER (WHERE (propertycountylandusecode IS NULL)) AS BIGINT) AS num_rows_missing, 100.0 * count(*) FILTER (WHERE (propertycountylandusecode IS NULL)) / count(*) AS percent_rows_missing FROM property_records
UNION ALL
SELECT 'propertylandusetypeid' AS "column", CAST(count(*) FILTER (WHERE (propertylandusetypeid IS NULL)) AS BIGINT) AS num_rows_missing, 100.0 * count(*) FILTER (WHERE (propertylandusetypeid IS NULL)) / count(*) AS percent_rows_missing FROM property_records
UNION ALL
SELECT 'propertyzoningdesc' AS "column", CAST(count(*) FILTER (WHERE (propertyzoningdesc IS NULL)) AS BIGINT) AS num_rows_missing, 100.0 * count(*) FILTER (WHERE (propertyzoningdesc IS NULL)) / count(*) AS percent_rows_missing FROM property_records
UNION ALL
SELECT 'rawcensustractandblock' AS "column", CAST(count(*) FILTER (WHERE (rawcensustractandblock IS NULL OR isnan(rawcensustractandblock))) AS BIGINT) AS num_rows_missing, 100.0 * count(*) FILTER (WHERE (rawcensustractandblock IS NULL OR isnan(rawcensustractandblock))) / count(*) AS percent_rows_missing FROM property_records
UNION ALL
SELECT 'regionidcity' AS "column", CAST(count(*) FILTER (WHERE (regionidcity IS NULL)) AS BIGINT) AS num_rows_missing, 100.0 * count(*) FILTER (WHERE (regionidcity IS NULL)) / count(*) AS percent_rows_missing FROM property_records
UNION ALL
SELECT 'regionidneighborhood' AS "column", CAST(count(*) FILTER (WHERE (regionidneighborhood IS NULL)) AS BIGINT) AS num_rows_missing, 100.0 * count(*) FILTER (WHERE (regionidneighborhood IS NULL)) / count(*) AS percent_rows_missing FROM property_records
UNION ALL
SELECT 'regionidzip' AS "column", CAST(count(*) FILTER (WHERE (regionidzip IS NULL)) AS BIGINT) AS num_rows_missing, 100.0 * count(*) FILTER (WHERE (regionidzip IS NULL)) / count(*) AS percent_rows_missing FROM property_records
UNION ALL
SELECT 'roomcnt' AS "column", CAST(count(*) FILTER (WHERE (roomcnt IS NULL OR isnan(roomcnt))) AS BIGINT) AS num_rows_missing, 100.0 * count(*) FILTER (WHERE (roomcnt IS NULL OR isnan(roomcnt))) / count(*) AS percent_rows_missing FROM property_records
UNION ALL
SELECT 'storytypeid' AS "column", CAST(count(*) FILTER (WHERE (storytypeid IS NULL)) AS BIGINT) AS num_rows_missing, 100.0 * count(*) FILTER (WHERE (storytypeid IS NULL)) / count(*) AS percent_rows_missing FROM property_records
UNION ALL
SELECT 'threequarterbathnbr' AS "column", CAST(count(*) FILTER (WHERE (threequarterbathnbr IS NULL OR isnan(threequarterbathnbr))) AS BIGINT) AS num_rows_missing, 100.0 * count(*) FILTER (WHERE (threequarterbathnbr IS NULL OR isnan(threequarterbathnbr))) / count(*) AS percent_rows_missing FROM property_records
UNION ALL
SELECT 'typeconstructiontypeid' AS "column", CAST(count(*) FILTER (WHERE (typeconstructiontypeid IS NULL)) AS BIGINT) AS num_rows_missing, 100.0 * count(*) FILTER (WHERE (typeconstructiontypeid IS NULL)) / count(*) AS percent_rows_missing FROM property_records
UNION ALL
SELECT 'unitcnt' AS "column", CAST(count(*) FILTER (WHERE (unitcnt IS NULL OR isnan(unitcnt))) AS BIGINT) AS num_rows_missing, 100.0 * count(*) FILTER (WHERE (unitcnt IS NULL OR isnan(unitcnt))) / count(*) AS percent_rows_missing FROM property_records
UNION ALL
SELECT 'yardbuildingsqft17' AS "column", CAST(count(*) FILTER (WHERE (yardbuildingsqft17 IS NULL OR isnan(yardbuildingsqft17))) AS BIGINT) AS num_rows_missing, 100.0 * count(*) FILTER (WHERE (yardbuildingsqft17 IS NULL OR isnan(yardbuildingsqft17))) / count(*) AS percent_rows_missing FROM property_records
UNION ALL
SELECT 'yearbuilt' AS "column", CAST(count(*) FILTER (WHERE (yearbuilt IS NULL)) AS BIGINT) AS num_rows_missing, 100.0 * count(*) FILTER (WHERE (yearbuilt IS NULL)) / count(*) AS percent_rows_missing FROM property_records
UNION ALL
SELECT 'numberofstories' AS "column", CAST(count(*) FILTER (WHERE (numberofstories IS NULL OR isnan(numberofstories))) AS BIGINT) AS num_rows_missing, 100.0 * count(*) FILTER (WHERE (numberofstories IS NULL OR isnan(numberofstories))) / count(*) AS percent_rows_missing FROM property_records
UNION ALL
SELECT 'fireplaceflag' AS "column", CAST(count(*) FILTER (WHERE (fireplaceflag IS NULL)) AS BIGINT) AS num_rows_missing, 100.0 * count(*) FILTER (WHERE (fireplaceflag IS NULL)) / count(*) AS percent_rows_missing FROM property_records
UNION ALL
SELECT 'structuretaxvaluedollarcnt' AS "column", CAST(count(*) FILTER (WHERE (structuretaxvaluedollarcnt IS NULL OR isnan(structuretaxvaluedollarcnt))) AS BIGINT) AS num_rows_missing, 100.0 * count(*) FILTER (WHERE (structuretaxvaluedollarcnt IS NULL OR isnan(structuretaxvaluedollarcnt))) / count(*) AS percent_rows_missing FROM property_records
UNION ALL
SELECT 'taxvaluedollarcnt' AS "column", CAST(count(*) FILTER (WHERE (taxvaluedollarcnt IS NULL OR isnan(taxvaluedollarcnt))) AS BIGINT) AS num_rows_missing, 100.0 * count(*) FILTER (WHERE (taxvaluedollarcnt IS NULL OR isnan(taxvaluedollarcnt))) / count(*) AS percent_rows_missing FROM property_records
UNION ALL
SELECT 'assessmentyear' AS "column", CAST(count(*) FILTER (WHERE (assessmentyear IS NULL)) AS BIGINT) AS num_rows_missing, 100.0 * count(*) FILTER (WHERE (assessmentyear IS NULL)) / count(*) AS percent_rows_missing FROM property_records
UNION ALL
SELECT 'landtaxvaluedollarcnt' AS "column", CAST(count(*) FILTER (WHERE (landtaxvaluedollarcnt IS NULL OR isnan(landtaxvaluedollarcnt))) AS BIGINT) AS num_rows_missing, 100.0 * count(*) FILTER (WHERE (landtaxvaluedollarcnt IS NULL OR isnan(landtaxvaluedollarcnt))) / count(*) AS percent_rows_missing FROM property_records
UNION ALL
SELECT 'taxamount' AS "column", CAST(count(*) FILTER (WHERE (taxamount IS NULL OR isnan(taxamount))) AS BIGINT) AS num_rows_missing, 100.0 * count(*) FILTER (WHERE (taxamount IS NULL OR isnan(taxamount))) / count(*) AS percent_rows_missing FROM property_records
UNION ALL
SELECT 'taxdelinquencyflag' AS "column", CAST(count(*) FILTER (WHERE (taxdelinquencyflag IS NULL)) AS BIGINT) AS num_rows_missing, 100.0 * count(*) FILTER (WHERE (taxdelinquencyflag IS NULL)) / count(*) AS percent_rows_missing FROM property_records
UNION ALL
SELECT 'taxdelinquencyyear' AS "column", CAST(count(*) FILTER (WHERE (taxdelinquencyyear IS NULL)) AS BIGINT) AS num_rows_missing, 100.0 * count(*) FILTER (WHERE (taxdelinquencyyear IS NULL)) / count(*) AS percent_rows_missing FROM property_records
UNION ALL
SELECT 'censustractandblock' AS "column", CAST(count(*) FILTER (WHERE (censustractandblock IS NULL OR isnan(censustractandblock))) AS BIGINT) AS num_rows_missing, 100.0 * count(*) FILTER (WHERE (censustractandblock IS NULL OR isnan(censustractandblock))) / count(*) AS percent_rows_missing FROM property_records
