-- Share of missing values of each property column within each county code.
SELECT fips, 'id' AS "column", CAST(count(*) AS BIGINT) AS rows, avg(CAST((id IS NULL) AS DOUBLE)) AS null_rate FROM property_records WHERE fips IS NOT NULL GROUP BY fips
UNION ALL
SELECT fips, 'parcelid' AS "column", CAST(count(*) AS BIGINT) AS rows, avg(CAST((parcelid IS NULL) AS DOUBLE)) AS null_rate FROM property_records WHERE fips IS NOT NULL GROUP BY fips
UNION ALL
SELECT fips, 'regionidcounty' AS "column", CAST(count(*) AS BIGINT) AS rows, avg(CAST((regionidcounty IS NULL) AS DOUBLE)) AS null_rate FROM property_records WHERE fips IS NOT NULL GROUP BY fips
UNION ALL
SELECT fips, 'airconditioningtypeid' AS "column", CAST(count(*) AS BIGINT) AS rows, avg(CAST((airconditioningtypeid IS NULL) AS DOUBLE)) AS null_rate FROM property_records WHERE fips IS NOT NULL GROUP BY fips
UNION ALL
SELECT fips, 'architecturalstyletypeid' AS "column", CAST(count(*) AS BIGINT) AS rows, avg(CAST((architecturalstyletypeid IS NULL) AS DOUBLE)) AS null_rate FROM property_records WHERE fips IS NOT NULL GROUP BY fips
UNION ALL
SELECT fips, 'basementsqft' AS "column", CAST(count(*) AS BIGINT) AS rows, avg(CAST((basementsqft IS NULL OR isnan(basementsqft)) AS DOUBLE)) AS null_rate FROM property_records WHERE fips IS NOT NULL GROUP BY fips
UNION ALL
SELECT fips, 'bathroomcnt' AS "column", CAST(count(*) AS BIGINT) AS rows, avg(CAST((bathroomcnt IS NULL OR isnan(bathroomcnt)) AS DOUBLE)) AS null_rate FROM property_records WHERE fips IS NOT NULL GROUP BY fips
UNION ALL
SELECT fips, 'bedroomcnt' AS "column", CAST(count(*) AS BIGINT) AS rows, avg(CAST((bedroomcnt IS NULL OR isnan(bedroomcnt)) AS DOUBLE)) AS null_rate FROM property_records WHERE fips IS NOT NULL GROUP BY fips
UNION ALL
SELECT fips, 'buildingclasstypeid' AS "column", CAST(count(*) AS BIGINT) AS rows, avg(CAST((buildingclasstypeid IS NULL) AS DOUBLE)) AS null_rate FROM property_records WHERE fips IS NOT NULL GROUP BY fips
UNION ALL
SELECT fips, 'buildingqualitytypeid' AS "column", CAST(count(*) AS BIGINT) AS rows, avg(CAST((buildingqualitytypeid IS NULL) AS DOUBLE)) AS null_rate FROM property_records WHERE fips IS NOT NULL GROUP BY fips
UNION ALL
SELECT fips, 'calculatedbathnbr' AS "column", CAST(count(*) AS BIGINT) AS rows, avg(CAST((calculatedbathnbr IS NULL OR isnan(calculatedbathnbr)) AS DOUBLE)) AS null_rate FROM property_records WHERE fips IS NOT NULL GROUP BY fips
UNION ALL
SELECT fips, 'decktypeid' AS "column", CAST(count(*) AS BIGINT) AS rows, avg(CAST((decktypeid IS NULL) AS DOUBLE)) AS null_rate FROM property_records WHERE fips IS NOT NULL GROUP BY fips
UNION ALL
SELECT fips, 'calculatedfinishedsquarefeet' AS "column", CAST(count(*) AS BIGINT) AS rows, avg(CAST((calculatedfinishedsquarefeet IS NULL OR isnan(calculatedfinishedsquarefeet)) AS DOUBLE)) AS null_rate FROM property_records WHERE fips IS NOT NULL GROUP BY fips
UNION ALL
SELECT fips, 'finishedsquarefeet12' AS "column", CAST(count(*) AS BIGINT) AS rows, avg(CAST((finishedsquarefeet12 IS NULL OR isnan(finishedsquarefeet12)) AS DOUBLE)) AS null_rate FROM property_records WHERE fips IS NOT NULL GROUP BY fips
UNION ALL
SELECT fips, 'finishedsquarefeet15' AS "column", CAST(count(*) AS BIGINT) AS rows, avg(CAST((finishedsquarefeet15 IS NULL OR isnan(finishedsquarefeet15)) AS DOUBLE)) AS null_rate FROM property_records WHERE fips IS NOT NULL GROUP BY fips
UNION ALL
SELECT fips, 'finishedsquarefeet50' AS "column", CAST(count(*) AS BIGINT) AS rows, avg(CAST((finishedsquarefeet50 IS NULL OR isnan(finishedsquarefeet50)) AS DOUBLE)) AS null_rate FROM property_records WHERE fips IS NOT NULL GROUP BY fips
UNION ALL
SELECT fips, 'fireplacecnt' AS "column", CAST(count(*) AS BIGINT) AS rows, avg(CAST((fireplacecnt IS NULL OR isnan(fireplacecnt)) AS DOUBLE)) AS null_rate FROM property_records WHERE fips IS NOT NULL GROUP BY fips
UNION ALL
SELECT fips, 'fullbathcnt' AS "column", CAST(count(*) AS BIGINT) AS rows, avg(CAST((fullbathcnt IS NULL OR isnan(fullbathcnt)) AS DOUBLE)) AS null_rate FROM property_records WHERE fips IS NOT NULL GROUP BY fips
UNION ALL
SELECT fips, 'garagecarcnt' AS "column", CAST(count(*) AS BIGINT) AS rows, avg(CAST((garagecarcnt IS NULL OR isnan(garagecarcnt)) AS DOUBLE)) AS null_rate FROM property_records WHERE fips IS NOT NULL GROUP BY fips
UNION ALL
SELECT fips, 'garagetotalsqft' AS "column", CAST(count(*) AS BIGINT) AS rows, avg(CAST((garagetotalsqft IS NULL OR isnan(garagetotalsqft)) AS DOUBLE)) AS null_rate FROM property_records WHERE fips IS NOT NULL GROUP BY fips
UNION ALL
SELECT fips, 'hashottuborspa' AS "column", CAST(count(*) AS BIGINT) AS rows, avg(CAST((hashottuborspa IS NULL) AS DOUBLE)) AS null_rate FROM property_records WHERE fips IS NOT NULL GROUP BY fips
UNION ALL
SELECT fips, 'heatingorsystemtypeid' AS "column", CAST(count(*) AS BIGINT) AS rows, avg(CAST((heatingorsystemtypeid IS NULL) AS DOUBLE)) AS null_rate FROM property_records WHERE fips IS NOT NULL GROUP BY fips
UNION ALL
SELECT fips, 'latitude' AS "column", CAST(count(*) AS BIGINT) AS rows, avg(CAST((latitude IS NULL OR isnan(latitude)) AS DOUBLE)) AS null_rate FROM property_records WHERE fips IS NOT NULL GROUP BY fips
UNION ALL
SELECT fips, 'longitude' AS "column", CAST(count(*) AS BIGINT) AS rows, avg(CAST((longitude IS NULL OR isnan(longitude)) AS DOUBLE)) AS null_rate FROM property_records WHERE fips IS NOT NULL GROUP BY fips
UNION ALL
SELECT fips, 'lotsizesquarefeet' AS "column", CAST(count(*) AS BIGINT) AS rows, avg(CAST((lotsizesquarefeet IS NULL OR isnan(lotsizesquarefeet)) AS DOUBLE)) AS null_rate FROM property_records WHERE fips IS NOT NULL GROUP BY fips
UNION ALL
SELECT fips, 'poolcnt' AS "column", CAST(count(*) AS BIGINT) AS rows, avg(CAST((poolcnt IS NULL OR isnan(poolcnt)) AS DOUBLE)) AS null_rate FROM property_records WHERE fips IS NOT NULL GROUP BY fips
UNION ALL
SELECT fips, 'poolsizesum' AS "column", CAST(count(*) AS BIGINT) AS rows, avg(CAST((poolsizesum IS NULL OR isnan(poolsizesum)) AS DOUBLE)) AS null_rate FROM property_records WHERE fips IS NOT NULL GROUP BY fips
UNION ALL
SELECT fips, 'propertycountylandusecode' AS "column", CAST(count(*) AS BIGINT) AS rows, avg(CAST((propertycountylandusecode IS NULL) AS DOUBLE)) AS null_rate FROM property_records WHERE fips IS NOT NULL GROUP BY fips
UNION ALL
SELECT fips, 'propertylandusetypeid' AS "column", CAST(count(*) AS BIGINT) AS rows, avg(CAST((propertylandusetypeid IS NULL) AS DOUBLE)) AS null_rate FROM property_records WHERE fips IS NOT NULL GROUP BY fips
UNION ALL
SELECT fips, 'propertyzoningdesc' AS "column", CAST(count(*) AS BIGINT) AS rows, avg(CAST((propertyzoningdesc IS NULL) AS DOUBLE)) AS null_rate FROM property_records WHERE fips IS NOT NULL GROUP BY fips
UNION ALL
SELECT fips, 'rawcensustractandblock' AS "column", CAST(count(*) AS BIGINT) AS rows, avg(CAST((rawcensustractandblock IS NULL OR isnan(rawcensustractandblock)) AS DOUBLE)) AS null_rate FROM property_records WHERE fips IS NOT NULL GROUP BY fips
UNION ALL
SELECT fips, 'regionidcity' AS "column", CAST(count(*) AS BIGINT) AS rows, avg(CAST((regionidcity IS NULL) AS DOUBLE)) AS null_rate FROM property_records WHERE fips IS NOT NULL GROUP BY fips
UNION ALL
SELECT fips, 'regionidneighborhood' AS "column", CAST(count(*) AS BIGINT) AS rows, avg(CAST((regionidneighborhood IS NULL) AS DOUBLE)) AS null_rate FROM property_records WHERE fips IS NOT NULL GROUP BY fips
UNION ALL
SELECT fips, 'regionidzip' AS "column", CAST(count(*) AS BIGINT) AS rows, avg(CAST((regionidzip IS NULL) AS DOUBLE)) AS null_rate FROM property_records WHERE fips IS NOT NULL GROUP BY fips
UNION ALL
SELECT fips, 'roomcnt' AS "column", CAST(count(*) AS BIGINT) AS rows, avg(CAST((roomcnt IS NULL OR isnan(roomcnt)) AS DOUBLE)) AS null_rate FROM property_records WHERE fips IS NOT NULL GROUP BY fips
UNION ALL
SELECT fips, 'storytypeid' AS "column", CAST(count(*) AS BIGINT) AS rows, avg(CAST((storytypeid IS NULL) AS DOUBLE)) AS null_rate FROM property_records WHERE fips IS NOT NULL GROUP BY fips
UNION ALL
SELECT fips, 'threequarterbathnbr' AS "column", CAST(count(*) AS BIGINT) AS rows, avg(CAST((threequarterbathnbr IS NULL OR isnan(threequarterbathnbr)) AS DOUBLE)) AS null_rate FROM property_records WHERE fips IS NOT NULL GROUP BY fips
UNION ALL
SELECT fips, 'typeconstructiontypeid' AS "column", CAST(count(*) AS BIGINT) AS rows, avg(CAST((typeconstructiontypeid IS NULL) AS DOUBLE)) AS null_rate FROM property_records WHERE fips IS NOT NULL GROUP BY fips
UNION ALL
SELECT fips, 'unitcnt' AS "column", CAST(count(*) AS BIGINT) AS rows, avg(CAST((unitcnt IS NULL OR isnan(unitcnt)) AS DOUBLE)) AS null_rate FROM property_records WHERE fips IS NOT NULL GROUP BY fips
UNION ALL
SELECT fips, 'yardbuildingsqft17' AS "column", CAST(count(*) AS BIGINT) AS rows, avg(CAST((yardbuildingsqft17 IS NULL OR isnan(yardbuildingsqft17)) AS DOUBLE)) AS null_rate FROM property_records WHERE fips IS NOT NULL GROUP BY fips
UNION ALL
SELECT fips, 'yearbuilt' AS "column", CAST(count(*) AS BIGINT) AS rows, avg(CAST((yearbuilt IS NULL) AS DOUBLE)) AS null_rate FROM property_records WHERE fips IS NOT NULL GROUP BY fips
UNION ALL
SELECT fips, 'numberofstories' AS "column", CAST(count(*) AS BIGINT) AS rows, avg(CAST((numberofstories IS NULL OR isnan(numberofstories)) AS DOUBLE)) AS null_rate FROM property_records WHERE fips IS NOT NULL GROUP BY fips
UNION ALL
SELECT fips, 'fireplaceflag' AS "column", CAST(count(*) AS BIGINT) AS rows, avg(CAST((fireplaceflag IS NULL) AS DOUBLE)) AS null_rate FROM property_records WHERE fips IS NOT NULL GROUP BY fips
UNION ALL
SELECT fips, 'structuretaxvaluedollarcnt' AS "column", CAST(count(*) AS BIGINT) AS rows, avg(CAST((structuretaxvaluedollarcnt IS NULL OR isnan(structuretaxvaluedollarcnt)) AS DOUBLE)) AS null_rate FROM property_records WHERE fips IS NOT NULL GROUP BY fips
UNION ALL
SELECT fips, 'taxvaluedollarcnt' AS "column", CAST(count(*) AS BIGINT) AS rows, avg(CAST((taxvaluedollarcnt IS NULL OR isnan(taxvaluedollarcnt)) AS DOUBLE)) AS null_rate FROM property_records WHERE fips IS NOT NULL GROUP BY fips
UNION ALL
SELECT fips, 'assessmentyear' AS "column", CAST(count(*) AS BIGINT) AS rows, avg(CAST((assessmentyear IS NULL) AS DOUBLE)) AS null_rate FROM property_records WHERE fips IS NOT NULL GROUP BY fips
UNION ALL
SELECT fips, 'landtaxvaluedollarcnt' AS "column", CAST(count(*) AS BIGINT) AS rows, avg(CAST((landtaxvaluedollarcnt IS NULL OR isnan(landtaxvaluedollarcnt)) AS DOUBLE)) AS null_rate FROM property_records WHERE fips IS NOT NULL GROUP BY fips
UNION ALL
SELECT fips, 'taxamount' AS "column", CAST(count(*) AS BIGINT) AS rows, avg(CAST((taxamount IS NULL OR isnan(taxamount)) AS DOUBLE)) AS null_rate FROM property_records WHERE fips IS NOT NULL GROUP BY fips
UNION ALL
SELECT fips, 'taxdelinquencyflag' AS "column", CAST(count(*) AS BIGINT) AS rows, avg(CAST((taxdelinquencyflag IS NULL) AS DOUBLE)) AS null_rate FROM property_records WHERE fips IS NOT NULL GROUP BY fips
UNION ALL
SELECT fips, 'taxdelinquencyyear' AS "column", CAST(count(*) AS BIGINT) AS rows, avg(CAST((taxdelinquencyyear IS NULL) AS DOUBLE)) AS null_rate FROM property_records WHERE fips IS NOT NULL GROUP BY fips
UNION ALL
SELECT fips, 'censustractandblock' AS "column", CAST(count(*) AS BIGINT) AS rows, avg(CAST((censustractandblock IS NULL OR isnan(censustractandblock)) AS DOUBLE)) AS null_rate FROM property_records WHERE fips IS NOT NULL GROUP BY fips
