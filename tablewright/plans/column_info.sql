-- Position, type and filled count of every property column.
SELECT CAST(0 AS INTEGER) AS position, 'id' AS "column", 'bigint' AS type, CAST(count(*) FILTER (WHERE NOT (id IS NULL)) AS BIGINT) AS non_null FROM property_records
UNION ALL
SELECT CAST(1 AS INTEGER) AS position, 'parcelid' AS "column", 'bigint' AS type, CAST(count(*) FILTER (WHERE NOT (parcelid IS NULL)) AS BIGINT) AS non_null FROM property_records
UNION ALL
SELECT CAST(2 AS INTEGER) AS position, 'fips' AS "column", 'int' AS type, CAST(count(*) FILTER (WHERE NOT (fips IS NULL)) AS BIGINT) AS non_null FROM property_records
UNION ALL
SELECT CAST(3 AS INTEGER) AS position, 'regionidcounty' AS "column", 'int' AS type, CAST(count(*) FILTER (WHERE NOT (regionidcounty IS NULL)) AS BIGINT) AS non_null FROM property_records
UNION ALL
SELECT CAST(4 AS INTEGER) AS position, 'airconditioningtypeid' AS "column", 'int' AS type, CAST(count(*) FILTER (WHERE NOT (airconditioningtypeid IS NULL)) AS BIGINT) AS non_null FROM property_records
UNION ALL
SELECT CAST(5 AS INTEGER) AS position, 'architecturalstyletypeid' AS "column", 'int' AS type, CAST(count(*) FILTER (WHERE NOT (architecturalstyletypeid IS NULL)) AS BIGINT) AS non_null FROM property_records
UNION ALL
SELECT CAST(6 AS INTEGER) AS position, 'basementsqft' AS "column", 'double' AS type, CAST(count(*) FILTER (WHERE NOT (basementsqft IS NULL OR isnan(basementsqft))) AS BIGINT) AS non_null FROM property_records
UNION ALL
SELECT CAST(7 AS INTEGER) AS position, 'bathroomcnt' AS "column", 'double' AS type, CAST(count(*) FILTER (WHERE NOT (bathroomcnt IS NULL OR isnan(bathroomcnt))) AS BIGINT) AS non_null FROM property_records
UNION ALL
SELECT CAST(8 AS INTEGER) AS position, 'bedroomcnt' AS "column", 'double' AS type, CAST(count(*) FILTER (WHERE NOT (bedroomcnt IS NULL OR isnan(bedroomcnt))) AS BIGINT) AS non_null FROM property_records
UNION ALL
SELECT CAST(9 AS INTEGER) AS position, 'buildingclasstypeid' AS "column", 'int' AS type, CAST(count(*) FILTER (WHERE NOT (buildingclasstypeid IS NULL)) AS BIGINT) AS non_null FROM property_records
UNION ALL
SELECT CAST(10 AS INTEGER) AS position, 'buildingqualitytypeid' AS "column", 'int' AS type, CAST(count(*) FILTER (WHERE NOT (buildingqualitytypeid IS NULL)) AS BIGINT) AS non_null FROM property_records
UNION ALL
SELECT CAST(11 AS INTEGER) AS position, 'calculatedbathnbr' AS "column", 'double' AS type, CAST(count(*) FILTER (WHERE NOT (calculatedbathnbr IS NULL OR isnan(calculatedbathnbr))) AS BIGINT) AS non_null FROM property_records
UNION ALL
SELECT CAST(12 AS INTEGER) AS position, 'decktypeid' AS "column", 'int' AS type, CAST(count(*) FILTER (WHERE NOT (decktypeid IS NULL)) AS BIGINT) AS non_null FROM property_records
UNION ALL
SELECT CAST(13 AS INTEGER) AS position, 'calculatedfinishedsquarefeet' AS "column", 'double' AS type, CAST(count(*) FILTER (WHERE NOT (calculatedfinishedsquarefeet IS NULL OR isnan(calculatedfinishedsquarefeet))) AS BIGINT) AS non_null FROM property_records
UNION ALL
SELECT CAST(14 AS INTEGER) AS position, 'finishedsquarefeet12' AS "column", 'double' AS type, CAST(count(*) FILTER (WHERE NOT (finishedsquarefeet12 IS NULL OR isnan(finishedsquarefeet12))) AS BIGINT) AS non_null FROM property_records
UNION ALL
SELECT CAST(15 AS INTEGER) AS position, 'finishedsquarefeet15' AS "column", 'double' AS type, CAST(count(*) FILTER (WHERE NOT (finishedsquarefeet15 IS NULL OR isnan(finishedsquarefeet15))) AS BIGINT) AS non_null FROM property_records
UNION ALL
SELECT CAST(16 AS INTEGER) AS position, 'finishedsquarefeet50' AS "column", 'double' AS type, CAST(count(*) FILTER (WHERE NOT (finishedsquarefeet50 IS NULL OR isnan(finishedsquarefeet50))) AS BIGINT) AS non_null FROM property_records
UNION ALL
SELECT CAST(17 AS INTEGER) AS position, 'fireplacecnt' AS "column", 'double' AS type, CAST(count(*) FILTER (WHERE NOT (fireplacecnt IS NULL OR isnan(fireplacecnt))) AS BIGINT) AS non_null FROM property_records
UNION ALL
SELECT CAST(18 AS INTEGER) AS position, 'fullbathcnt' AS "column", 'double' AS type, CAST(count(*) FILTER (WHERE NOT (fullbathcnt IS NULL OR isnan(fullbathcnt))) AS BIGINT) AS non_null FROM property_records
UNION ALL
SELECT CAST(19 AS INTEGER) AS position, 'garagecarcnt' AS "column", 'double' AS type, CAST(count(*) FILTER (WHERE NOT (garagecarcnt IS NULL OR isnan(garagecarcnt))) AS BIGINT) AS non_null FROM property_records
UNION ALL
SELECT CAST(20 AS INTEGER) AS position, 'garagetotalsqft' AS "column", 'double' AS type, CAST(count(*) FILTER (WHERE NOT (garagetotalsqft IS NULL OR isnan(garagetotalsqft))) AS BIGINT) AS non_null FROM property_records
UNION ALL
SELECT CAST(21 AS INTEGER) AS position, 'hashottuborspa' AS "column", 'string' AS type, CAST(count(*) FILTER (WHERE NOT (hashottuborspa IS NULL)) AS BIGINT) AS non_null FROM property_records
UNION ALL
SELECT CAST(22 AS INTEGER) AS position, 'heatingorsystemtypeid' AS "column", 'int' AS type, CAST(count(*) FILTER (WHERE NOT (heatingorsystemtypeid IS NULL)) AS BIGINT) AS non_null FROM property_records
UNION ALL
SELECT CAST(23 AS INTEGER) AS position, 'latitude' AS "column", 'double' AS type, CAST(count(*) FILTER (WHERE NOT (latitude IS NULL OR isnan(latitude))) AS BIGINT) AS non_null FROM property_records
UNION ALL
SELECT CAST(24 AS INTEGER) AS position, 'longitude' AS "column", 'double' AS type, CAST(count(*) FILTER (WHERE NOT (longitude IS NULL OR isnan(longitude))) AS BIGINT) AS non_null FROM property_records
UNION ALL
SELECT CAST(25 AS INTEGER) AS position, 'lotsizesquarefeet' AS "column", 'double' AS type, CAST(count(*) FILTER (WHERE NOT (lotsizesquarefeet IS NULL OR isnan(lotsizesquarefeet))) AS BIGINT) AS non_null FROM property_records
UNION ALL
SELECT CAST(26 AS INTEGER) AS position, 'poolcnt' AS "column", 'double' AS type, CAST(count(*) FILTER (WHERE NOT (poolcnt IS NULL OR isnan(poolcnt))) AS BIGINT) AS non_null FROM property_records
UNION ALL
SELECT CAST(27 AS INTEGER) AS position, 'poolsizesum' AS "column", 'double' AS type, CAST(count(*) FILTER (WHERE NOT (poolsizesum IS NULL OR isnan(poolsizesum))) AS BIGINT) AS non_null FROM property_records
UNION ALL
SELECT CAST(28 AS INTEGER) AS position, 'propertycountylandusecode' AS "column", 'string' AS type, CAST(count(*) FILTER (WHERE NOT (propertycountylandusecode IS NULL)) AS BIGINT) AS non_null FROM property_records
UNION ALL
SELECT CAST(29 AS INTEGER) AS position, 'propertylandusetypeid' AS "column", 'int' AS type, CAST(count(*) FILTER (WHERE NOT (propertylandusetypeid IS NULL)) AS BIGINT) AS non_null FROM property_records
UNION ALL
SELECT CAST(30 AS INTEGER) AS position, 'propertyzoningdesc' AS "column", 'string' AS type, CAST(count(*) FILTER (WHERE NOT (propertyzoningdesc IS NULL)) AS BIGINT) AS non_null FROM property_records
UNION ALL
SELECT CAST(31 AS INTEGER) AS position, 'rawcensustractandblock' AS "column", 'double' AS type, CAST(count(*) FILTER (WHERE NOT (rawcensustractandblock IS NULL OR isnan(rawcensustractandblock))) AS BIGINT) AS non_null FROM property_records
UNION ALL
SELECT CAST(32 AS INTEGER) AS position, 'regionidcity' AS "column", 'int' AS type, CAST(count(*) FILTER (WHERE NOT (regionidcity IS NULL)) AS BIGINT) AS non_null FROM property_records
UNION ALL
SELECT CAST(33 AS INTEGER) AS position, 'regionidneighborhood' AS "column", 'int' AS type, CAST(count(*) FILTER (WHERE NOT (regionidneighborhood IS NULL)) AS BIGINT) AS non_null FROM property_records
UNION ALL
SELECT CAST(34 AS INTEGER) AS position, 'regionidzip' AS "column", 'int' AS type, CAST(count(*) FILTER (WHERE NOT (regionidzip IS NULL)) AS BIGINT) AS non_null FROM property_records
UNION ALL
SELECT CAST(35 AS INTEGER) AS position, 'roomcnt' AS "column", 'double' AS type, CAST(count(*) FILTER (WHERE NOT (roomcnt IS NULL OR isnan(roomcnt))) AS BIGINT) AS non_null FROM property_records
UNION ALL
SELECT CAST(36 AS INTEGER) AS position, 'storytypeid' AS "column", 'int' AS type, CAST(count(*) FILTER (WHERE NOT (storytypeid IS NULL)) AS BIGINT) AS non_null FROM property_records
UNION ALL
SELECT CAST(37 AS INTEGER) AS position, 'threequarterbathnbr' AS "column", 'double' AS type, CAST(count(*) FILTER (WHERE NOT (threequarterbathnbr IS NULL OR isnan(threequarterbathnbr))) AS BIGINT) AS non_null FROM property_records
UNION ALL
SELECT CAST(38 AS INTEGER) AS position, 'typeconstructiontypeid' AS "column", 'int' AS type, CAST(count(*) FILTER (WHERE NOT (typeconstructiontypeid IS NULL)) AS BIGINT) AS non_null FROM property_records
UNION ALL
SELECT CAST(39 AS INTEGER) AS position, 'unitcnt' AS "column", 'double' AS type, CAST(count(*) FILTER (WHERE NOT (unitcnt IS NULL OR isnan(unitcnt))) AS BIGINT) AS non_null FROM property_records
UNION ALL
SELECT CAST(40 AS INTEGER) AS position, 'yardbuildingsqft17' AS "column", 'double' AS type, CAST(count(*) FILTER (WHERE NOT (yardbuildingsqft17 IS NULL OR isnan(yardbuildingsqft17))) AS BIGINT) AS non_null FROM property_records
UNION ALL
SELECT CAST(41 AS INTEGER) AS position, 'yearbuilt' AS "column", 'int' AS type, CAST(count(*) FILTER (WHERE NOT (yearbuilt IS NULL)) AS BIGINT) AS non_null FROM property_records
UNION ALL
SELECT CAST(42 AS INTEGER) AS position, 'numberofstories' AS "column", 'double' AS type, CAST(count(*) FILTER (WHERE NOT (numberofstories IS NULL OR isnan(numberofstories))) AS BIGINT) AS non_null FROM property_records
UNION ALL
SELECT CAST(43 AS INTEGER) AS position, 'fireplaceflag' AS "column", 'string' AS type, CAST(count(*) FILTER (WHERE NOT (fireplaceflag IS NULL)) AS BIGINT) AS non_null FROM property_records
UNION ALL
SELECT CAST(44 AS INTEGER) AS position, 'structuretaxvaluedollarcnt' AS "column", 'double' AS type, CAST(count(*) FILTER (WHERE NOT (structuretaxvaluedollarcnt IS NULL OR isnan(structuretaxvaluedollarcnt))) AS BIGINT) AS non_null FROM property_records
UNION ALL
SELECT CAST(45 AS INTEGER) AS position, 'taxvaluedollarcnt' AS "column", 'double' AS type, CAST(count(*) FILTER (WHERE NOT (taxvaluedollarcnt IS NULL OR isnan(taxvaluedollarcnt))) AS BIGINT) AS non_null FROM property_records
UNION ALL
SELECT CAST(46 AS INTEGER) AS position, 'assessmentyear' AS "column", 'int' AS type, CAST(count(*) FILTER (WHERE NOT (assessmentyear IS NULL)) AS BIGINT) AS non_null FROM property_records
UNION ALL
SELECT CAST(47 AS INTEGER) AS position, 'landtaxvaluedollarcnt' AS "column", 'double' AS type, CAST(count(*) FILTER (WHERE NOT (landtaxvaluedollarcnt IS NULL OR isnan(landtaxvaluedollarcnt))) AS BIGINT) AS non_null FROM property_records
UNION ALL
SELECT CAST(48 AS INTEGER) AS position, 'taxamount' AS "column", 'double' AS type, CAST(count(*) FILTER (WHERE NOT (taxamount IS NULL OR isnan(taxamount))) AS BIGINT) AS non_null FROM property_records
UNION ALL
SELECT CAST(49 AS INTEGER) AS position, 'taxdelinquencyflag' AS "column", 'string' AS type, CAST(count(*) FILTER (WHERE NOT (taxdelinquencyflag IS NULL)) AS BIGINT) AS non_null FROM property_records
UNION ALL
SELECT CAST(50 AS INTEGER) AS position, 'taxdelinquencyyear' AS "column", 'int' AS type, CAST(count(*) FILTER (WHERE NOT (taxdelinquencyyear IS NULL)) AS BIGINT) AS non_null FROM property_records
UNION ALL
SELECT CAST(51 AS INTEGER) AS position, 'censustractandblock' AS "column", 'double' AS type, CAST(count(*) FILTER (WHERE NOT (censustractandblock IS NULL OR isnan(censustractandblock))) AS BIGINT) AS non_null FROM property_records
