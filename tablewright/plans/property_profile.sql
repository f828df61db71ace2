-- Every property column in one long table: info, describe, missing values, value counts, bins.
SELECT 'info' AS section, 'id' AS "column", 'non_null' AS item, CAST(count(*) FILTER (WHERE NOT (id IS NULL)) AS DOUBLE) AS value FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'id', 'num_rows_missing', CAST(count(*) FILTER (WHERE (id IS NULL)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'id', 'percent_rows_missing', 100.0 * count(*) FILTER (WHERE (id IS NULL)) / count(*) FROM property_records
UNION ALL
SELECT 'info' AS section, 'parcelid' AS "column", 'non_null' AS item, CAST(count(*) FILTER (WHERE NOT (parcelid IS NULL)) AS DOUBLE) AS value FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'parcelid', 'num_rows_missing', CAST(count(*) FILTER (WHERE (parcelid IS NULL)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'parcelid', 'percent_rows_missing', 100.0 * count(*) FILTER (WHERE (parcelid IS NULL)) / count(*) FROM property_records
UNION ALL
SELECT 'info' AS section, 'fips' AS "column", 'non_null' AS item, CAST(count(*) FILTER (WHERE NOT (fips IS NULL)) AS DOUBLE) AS value FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'fips', 'num_rows_missing', CAST(count(*) FILTER (WHERE (fips IS NULL)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'fips', 'percent_rows_missing', 100.0 * count(*) FILTER (WHERE (fips IS NULL)) / count(*) FROM property_records
UNION ALL
SELECT 'info' AS section, 'regionidcounty' AS "column", 'non_null' AS item, CAST(count(*) FILTER (WHERE NOT (regionidcounty IS NULL)) AS DOUBLE) AS value FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'regionidcounty', 'num_rows_missing', CAST(count(*) FILTER (WHERE (regionidcounty IS NULL)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'regionidcounty', 'percent_rows_missing', 100.0 * count(*) FILTER (WHERE (regionidcounty IS NULL)) / count(*) FROM property_records
UNION ALL
SELECT 'info' AS section, 'airconditioningtypeid' AS "column", 'non_null' AS item, CAST(count(*) FILTER (WHERE NOT (airconditioningtypeid IS NULL)) AS DOUBLE) AS value FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'airconditioningtypeid', 'num_rows_missing', CAST(count(*) FILTER (WHERE (airconditioningtypeid IS NULL)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'airconditioningtypeid', 'percent_rows_missing', 100.0 * count(*) FILTER (WHERE (airconditioningtypeid IS NULL)) / count(*) FROM property_records
UNION ALL
SELECT 'info' AS section, 'architecturalstyletypeid' AS "column", 'non_null' AS item, CAST(count(*) FILTER (WHERE NOT (architecturalstyletypeid IS NULL)) AS DOUBLE) AS value FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'architecturalstyletypeid', 'num_rows_missing', CAST(count(*) FILTER (WHERE (architecturalstyletypeid IS NULL)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'architecturalstyletypeid', 'percent_rows_missing', 100.0 * count(*) FILTER (WHERE (architecturalstyletypeid IS NULL)) / count(*) FROM property_records
UNION ALL
SELECT 'info' AS section, 'basementsqft' AS "column", 'non_null' AS item, CAST(count(*) FILTER (WHERE NOT (basementsqft IS NULL OR isnan(basementsqft))) AS DOUBLE) AS value FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'basementsqft', 'num_rows_missing', CAST(count(*) FILTER (WHERE (basementsqft IS NULL OR isnan(basementsqft))) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'basementsqft', 'percent_rows_missing', 100.0 * count(*) FILTER (WHERE (basementsqft IS NULL OR isnan(basementsqft))) / count(*) FROM property_records
UNION ALL
SELECT 'info' AS section, 'bathroomcnt' AS "column", 'non_null' AS item, CAST(count(*) FILTER (WHERE NOT (bathroomcnt IS NULL OR isnan(bathroomcnt))) AS DOUBLE) AS value FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'bathroomcnt', 'num_rows_missing', CAST(count(*) FILTER (WHERE (bathroomcnt IS NULL OR isnan(bathroomcnt))) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'bathroomcnt', 'percent_rows_missing', 100.0 * count(*) FILTER (WHERE (bathroomcnt IS NULL OR isnan(bathroomcnt))) / count(*) FROM property_records
UNION ALL
SELECT 'info' AS section, 'bedroomcnt' AS "column", 'non_null' AS item, CAST(count(*) FILTER (WHERE NOT (bedroomcnt IS NULL OR isnan(bedroomcnt))) AS DOUBLE) AS value FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'bedroomcnt', 'num_rows_missing', CAST(count(*) FILTER (WHERE (bedroomcnt IS NULL OR isnan(bedroomcnt))) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'bedroomcnt', 'percent_rows_missing', 100.0 * count(*) FILTER (WHERE (bedroomcnt IS NULL OR isnan(bedroomcnt))) / count(*) FROM property_records
UNION ALL
SELECT 'info' AS section, 'buildingclasstypeid' AS "column", 'non_null' AS item, CAST(count(*) FILTER (WHERE NOT (buildingclasstypeid IS NULL)) AS DOUBLE) AS value FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'buildingclasstypeid', 'num_rows_missing', CAST(count(*) FILTER (WHERE (buildingclasstypeid IS NULL)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'buildingclasstypeid', 'percent_rows_missing', 100.0 * count(*) FILTER (WHERE (buildingclasstypeid IS NULL)) / count(*) FROM property_records
UNION ALL
SELECT 'info' AS section, 'buildingqualitytypeid' AS "column", 'non_null' AS item, CAST(count(*) FILTER (WHERE NOT (buildingqualitytypeid IS NULL)) AS DOUBLE) AS value FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'buildingqualitytypeid', 'num_rows_missing', CAST(count(*) FILTER (WHERE (buildingqualitytypeid IS NULL)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'buildingqualitytypeid', 'percent_rows_missing', 100.0 * count(*) FILTER (WHERE (buildingqualitytypeid IS NULL)) / count(*) FROM property_records
UNION ALL
SELECT 'info' AS section, 'calculatedbathnbr' AS "column", 'non_null' AS item, CAST(count(*) FILTER (WHERE NOT (calculatedbathnbr IS NULL OR isnan(calculatedbathnbr))) AS DOUBLE) AS value FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'calculatedbathnbr', 'num_rows_missing', CAST(count(*) FILTER (WHERE (calculatedbathnbr IS NULL OR isnan(calculatedbathnbr))) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'calculatedbathnbr', 'percent_rows_missing', 100.0 * count(*) FILTER (WHERE (calculatedbathnbr IS NULL OR isnan(calculatedbathnbr))) / count(*) FROM property_records
UNION ALL
SELECT 'info' AS section, 'decktypeid' AS "column", 'non_null' AS item, CAST(count(*) FILTER (WHERE NOT (decktypeid IS NULL)) AS DOUBLE) AS value FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'decktypeid', 'num_rows_missing', CAST(count(*) FILTER (WHERE (decktypeid IS NULL)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'decktypeid', 'percent_rows_missing', 100.0 * count(*) FILTER (WHERE (decktypeid IS NULL)) / count(*) FROM property_records
UNION ALL
SELECT 'info' AS section, 'calculatedfinishedsquarefeet' AS "column", 'non_null' AS item, CAST(count(*) FILTER (WHERE NOT (calculatedfinishedsquarefeet IS NULL OR isnan(calculatedfinishedsquarefeet))) AS DOUBLE) AS value FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'calculatedfinishedsquarefeet', 'num_rows_missing', CAST(count(*) FILTER (WHERE (calculatedfinishedsquarefeet IS NULL OR isnan(calculatedfinishedsquarefeet))) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'calculatedfinishedsquarefeet', 'percent_rows_missing', 100.0 * count(*) FILTER (WHERE (calculatedfinishedsquarefeet IS NULL OR isnan(calculatedfinishedsquarefeet))) / count(*) FROM property_records
UNION ALL
SELECT 'info' AS section, 'finishedsquarefeet12' AS "column", 'non_null' AS item, CAST(count(*) FILTER (WHERE NOT (finishedsquarefeet12 IS NULL OR isnan(finishedsquarefeet12))) AS DOUBLE) AS value FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'finishedsquarefeet12', 'num_rows_missing', CAST(count(*) FILTER (WHERE (finishedsquarefeet12 IS NULL OR isnan(finishedsquarefeet12))) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'finishedsquarefeet12', 'percent_rows_missing', 100.0 * count(*) FILTER (WHERE (finishedsquarefeet12 IS NULL OR isnan(finishedsquarefeet12))) / count(*) FROM property_records
UNION ALL
SELECT 'info' AS section, 'finishedsquarefeet15' AS "column", 'non_null' AS item, CAST(count(*) FILTER (WHERE NOT (finishedsquarefeet15 IS NULL OR isnan(finishedsquarefeet15))) AS DOUBLE) AS value FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'finishedsquarefeet15', 'num_rows_missing', CAST(count(*) FILTER (WHERE (finishedsquarefeet15 IS NULL OR isnan(finishedsquarefeet15))) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'finishedsquarefeet15', 'percent_rows_missing', 100.0 * count(*) FILTER (WHERE (finishedsquarefeet15 IS NULL OR isnan(finishedsquarefeet15))) / count(*) FROM property_records
UNION ALL
SELECT 'info' AS section, 'finishedsquarefeet50' AS "column", 'non_null' AS item, CAST(count(*) FILTER (WHERE NOT (finishedsquarefeet50 IS NULL OR isnan(finishedsquarefeet50))) AS DOUBLE) AS value FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'finishedsquarefeet50', 'num_rows_missing', CAST(count(*) FILTER (WHERE (finishedsquarefeet50 IS NULL OR isnan(finishedsquarefeet50))) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'finishedsquarefeet50', 'percent_rows_missing', 100.0 * count(*) FILTER (WHERE (finishedsquarefeet50 IS NULL OR isnan(finishedsquarefeet50))) / count(*) FROM property_records
UNION ALL
SELECT 'info' AS section, 'fireplacecnt' AS "column", 'non_null' AS item, CAST(count(*) FILTER (WHERE NOT (fireplacecnt IS NULL OR isnan(fireplacecnt))) AS DOUBLE) AS value FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'fireplacecnt', 'num_rows_missing', CAST(count(*) FILTER (WHERE (fireplacecnt IS NULL OR isnan(fireplacecnt))) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'fireplacecnt', 'percent_rows_missing', 100.0 * count(*) FILTER (WHERE (fireplacecnt IS NULL OR isnan(fireplacecnt))) / count(*) FROM property_records
UNION ALL
SELECT 'info' AS section, 'fullbathcnt' AS "column", 'non_null' AS item, CAST(count(*) FILTER (WHERE NOT (fullbathcnt IS NULL OR isnan(fullbathcnt))) AS DOUBLE) AS value FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'fullbathcnt', 'num_rows_missing', CAST(count(*) FILTER (WHERE (fullbathcnt IS NULL OR isnan(fullbathcnt))) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'fullbathcnt', 'percent_rows_missing', 100.0 * count(*) FILTER (WHERE (fullbathcnt IS NULL OR isnan(fullbathcnt))) / count(*) FROM property_records
UNION ALL
SELECT 'info' AS section, 'garagecarcnt' AS "column", 'non_null' AS item, CAST(count(*) FILTER (WHERE NOT (garagecarcnt IS NULL OR isnan(garagecarcnt))) AS DOUBLE) AS value FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'garagecarcnt', 'num_rows_missing', CAST(count(*) FILTER (WHERE (garagecarcnt IS NULL OR isnan(garagecarcnt))) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'garagecarcnt', 'percent_rows_missing', 100.0 * count(*) FILTER (WHERE (garagecarcnt IS NULL OR isnan(garagecarcnt))) / count(*) FROM property_records
UNION ALL
SELECT 'info' AS section, 'garagetotalsqft' AS "column", 'non_null' AS item, CAST(count(*) FILTER (WHERE NOT (garagetotalsqft IS NULL OR isnan(garagetotalsqft))) AS DOUBLE) AS value FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'garagetotalsqft', 'num_rows_missing', CAST(count(*) FILTER (WHERE (garagetotalsqft IS NULL OR isnan(garagetotalsqft))) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'garagetotalsqft', 'percent_rows_missing', 100.0 * count(*) FILTER (WHERE (garagetotalsqft IS NULL OR isnan(garagetotalsqft))) / count(*) FROM property_records
UNION ALL
SELECT 'info' AS section, 'hashottuborspa' AS "column", 'non_null' AS item, CAST(count(*) FILTER (WHERE NOT (hashottuborspa IS NULL)) AS DOUBLE) AS value FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'hashottuborspa', 'num_rows_missing', CAST(count(*) FILTER (WHERE (hashottuborspa IS NULL)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'hashottuborspa', 'percent_rows_missing', 100.0 * count(*) FILTER (WHERE (hashottuborspa IS NULL)) / count(*) FROM property_records
UNION ALL
SELECT 'info' AS section, 'heatingorsystemtypeid' AS "column", 'non_null' AS item, CAST(count(*) FILTER (WHERE NOT (heatingorsystemtypeid IS NULL)) AS DOUBLE) AS value FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'heatingorsystemtypeid', 'num_rows_missing', CAST(count(*) FILTER (WHERE (heatingorsystemtypeid IS NULL)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'heatingorsystemtypeid', 'percent_rows_missing', 100.0 * count(*) FILTER (WHERE (heatingorsystemtypeid IS NULL)) / count(*) FROM property_records
UNION ALL
SELECT 'info' AS section, 'latitude' AS "column", 'non_null' AS item, CAST(count(*) FILTER (WHERE NOT (latitude IS NULL OR isnan(latitude))) AS DOUBLE) AS value FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'latitude', 'num_rows_missing', CAST(count(*) FILTER (WHERE (latitude IS NULL OR isnan(latitude))) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'latitude', 'percent_rows_missing', 100.0 * count(*) FILTER (WHERE (latitude IS NULL OR isnan(latitude))) / count(*) FROM property_records
UNION ALL
SELECT 'info' AS section, 'longitude' AS "column", 'non_null' AS item, CAST(count(*) FILTER (WHERE NOT (longitude IS NULL OR isnan(longitude))) AS DOUBLE) AS value FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'longitude', 'num_rows_missing', CAST(count(*) FILTER (WHERE (longitude IS NULL OR isnan(longitude))) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'longitude', 'percent_rows_missing', 100.0 * count(*) FILTER (WHERE (longitude IS NULL OR isnan(longitude))) / count(*) FROM property_records
UNION ALL
SELECT 'info' AS section, 'lotsizesquarefeet' AS "column", 'non_null' AS item, CAST(count(*) FILTER (WHERE NOT (lotsizesquarefeet IS NULL OR isnan(lotsizesquarefeet))) AS DOUBLE) AS value FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'lotsizesquarefeet', 'num_rows_missing', CAST(count(*) FILTER (WHERE (lotsizesquarefeet IS NULL OR isnan(lotsizesquarefeet))) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'lotsizesquarefeet', 'percent_rows_missing', 100.0 * count(*) FILTER (WHERE (lotsizesquarefeet IS NULL OR isnan(lotsizesquarefeet))) / count(*) FROM property_records
UNION ALL
SELECT 'info' AS section, 'poolcnt' AS "column", 'non_null' AS item, CAST(count(*) FILTER (WHERE NOT (poolcnt IS NULL OR isnan(poolcnt))) AS DOUBLE) AS value FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'poolcnt', 'num_rows_missing', CAST(count(*) FILTER (WHERE (poolcnt IS NULL OR isnan(poolcnt))) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'poolcnt', 'percent_rows_missing', 100.0 * count(*) FILTER (WHERE (poolcnt IS NULL OR isnan(poolcnt))) / count(*) FROM property_records
UNION ALL
SELECT 'info' AS section, 'poolsizesum' AS "column", 'non_null' AS item, CAST(count(*) FILTER (WHERE NOT (poolsizesum IS NULL OR isnan(poolsizesum))) AS DOUBLE) AS value FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'poolsizesum', 'num_rows_missing', CAST(count(*) FILTER (WHERE (poolsizesum IS NULL OR isnan(poolsizesum))) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'poolsizesum', 'percent_rows_missing', 100.0 * count(*) FILTER (WHERE (poolsizesum IS NULL OR isnan(poolsizesum))) / count(*) FROM property_records
UNION ALL
SELECT 'info' AS section, 'propertycountylandusecode' AS "column", 'non_null' AS item, CAST(count(*) FILTER (WHERE NOT (propertycountylandusecode IS NULL)) AS DOUBLE) AS value FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'propertycountylandusecode', 'num_rows_missing', CAST(count(*) FILTER (WHERE (propertycountylandusecode IS NULL)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'propertycountylandusecode', 'percent_rows_missing', 100.0 * count(*) FILTER (WHERE (propertycountylandusecode IS NULL)) / count(*) FROM property_records
UNION ALL
SELECT 'info' AS section, 'propertylandusetypeid' AS "column", 'non_null' AS item, CAST(count(*) FILTER (WHERE NOT (propertylandusetypeid IS NULL)) AS DOUBLE) AS value FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'propertylandusetypeid', 'num_rows_missing', CAST(count(*) FILTER (WHERE (propertylandusetypeid IS NULL)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'propertylandusetypeid', 'percent_rows_missing', 100.0 * count(*) FILTER (WHERE (propertylandusetypeid IS NULL)) / count(*) FROM property_records
UNION ALL
SELECT 'info' AS section, 'propertyzoningdesc' AS "column", 'non_null' AS item, CAST(count(*) FILTER (WHERE NOT (propertyzoningdesc IS NULL)) AS DOUBLE) AS value FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'propertyzoningdesc', 'num_rows_missing', CAST(count(*) FILTER (WHERE (propertyzoningdesc IS NULL)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'propertyzoningdesc', 'percent_rows_missing', 100.0 * count(*) FILTER (WHERE (propertyzoningdesc IS NULL)) / count(*) FROM property_records
UNION ALL
SELECT 'info' AS section, 'rawcensustractandblock' AS "column", 'non_null' AS item, CAST(count(*) FILTER (WHERE NOT (rawcensustractandblock IS NULL OR isnan(rawcensustractandblock))) AS DOUBLE) AS value FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'rawcensustractandblock', 'num_rows_missing', CAST(count(*) FILTER (WHERE (rawcensustractandblock IS NULL OR isnan(rawcensustractandblock))) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'rawcensustractandblock', 'percent_rows_missing', 100.0 * count(*) FILTER (WHERE (rawcensustractandblock IS NULL OR isnan(rawcensustractandblock))) / count(*) FROM property_records
UNION ALL
SELECT 'info' AS section, 'regionidcity' AS "column", 'non_null' AS item, CAST(count(*) FILTER (WHERE NOT (regionidcity IS NULL)) AS DOUBLE) AS value FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'regionidcity', 'num_rows_missing', CAST(count(*) FILTER (WHERE (regionidcity IS NULL)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'regionidcity', 'percent_rows_missing', 100.0 * count(*) FILTER (WHERE (regionidcity IS NULL)) / count(*) FROM property_records
UNION ALL
SELECT 'info' AS section, 'regionidneighborhood' AS "column", 'non_null' AS item, CAST(count(*) FILTER (WHERE NOT (regionidneighborhood IS NULL)) AS DOUBLE) AS value FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'regionidneighborhood', 'num_rows_missing', CAST(count(*) FILTER (WHERE (regionidneighborhood IS NULL)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'regionidneighborhood', 'percent_rows_missing', 100.0 * count(*) FILTER (WHERE (regionidneighborhood IS NULL)) / count(*) FROM property_records
UNION ALL
SELECT 'info' AS section, 'regionidzip' AS "column", 'non_null' AS item, CAST(count(*) FILTER (WHERE NOT (regionidzip IS NULL)) AS DOUBLE) AS value FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'regionidzip', 'num_rows_missing', CAST(count(*) FILTER (WHERE (regionidzip IS NULL)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'regionidzip', 'percent_rows_missing', 100.0 * count(*) FILTER (WHERE (regionidzip IS NULL)) / count(*) FROM property_records
UNION ALL
SELECT 'info' AS section, 'roomcnt' AS "column", 'non_null' AS item, CAST(count(*) FILTER (WHERE NOT (roomcnt IS NULL OR isnan(roomcnt))) AS DOUBLE) AS value FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'roomcnt', 'num_rows_missing', CAST(count(*) FILTER (WHERE (roomcnt IS NULL OR isnan(roomcnt))) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'roomcnt', 'percent_rows_missing', 100.0 * count(*) FILTER (WHERE (roomcnt IS NULL OR isnan(roomcnt))) / count(*) FROM property_records
UNION ALL
SELECT 'info' AS section, 'storytypeid' AS "column", 'non_null' AS item, CAST(count(*) FILTER (WHERE NOT (storytypeid IS NULL)) AS DOUBLE) AS value FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'storytypeid', 'num_rows_missing', CAST(count(*) FILTER (WHERE (storytypeid IS NULL)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'storytypeid', 'percent_rows_missing', 100.0 * count(*) FILTER (WHERE (storytypeid IS NULL)) / count(*) FROM property_records
UNION ALL
SELECT 'info' AS section, 'threequarterbathnbr' AS "column", 'non_null' AS item, CAST(count(*) FILTER (WHERE NOT (threequarterbathnbr IS NULL OR isnan(threequarterbathnbr))) AS DOUBLE) AS value FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'threequarterbathnbr', 'num_rows_missing', CAST(count(*) FILTER (WHERE (threequarterbathnbr IS NULL OR isnan(threequarterbathnbr))) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'threequarterbathnbr', 'percent_rows_missing', 100.0 * count(*) FILTER (WHERE (threequarterbathnbr IS NULL OR isnan(threequarterbathnbr))) / count(*) FROM property_records
UNION ALL
SELECT 'info' AS section, 'typeconstructiontypeid' AS "column", 'non_null' AS item, CAST(count(*) FILTER (WHERE NOT (typeconstructiontypeid IS NULL)) AS DOUBLE) AS value FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'typeconstructiontypeid', 'num_rows_missing', CAST(count(*) FILTER (WHERE (typeconstructiontypeid IS NULL)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'typeconstructiontypeid', 'percent_rows_missing', 100.0 * count(*) FILTER (WHERE (typeconstructiontypeid IS NULL)) / count(*) FROM property_records
UNION ALL
SELECT 'info' AS section, 'unitcnt' AS "column", 'non_null' AS item, CAST(count(*) FILTER (WHERE NOT (unitcnt IS NULL OR isnan(unitcnt))) AS DOUBLE) AS value FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'unitcnt', 'num_rows_missing', CAST(count(*) FILTER (WHERE (unitcnt IS NULL OR isnan(unitcnt))) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'unitcnt', 'percent_rows_missing', 100.0 * count(*) FILTER (WHERE (unitcnt IS NULL OR isnan(unitcnt))) / count(*) FROM property_records
UNION ALL
SELECT 'info' AS section, 'yardbuildingsqft17' AS "column", 'non_null' AS item, CAST(count(*) FILTER (WHERE NOT (yardbuildingsqft17 IS NULL OR isnan(yardbuildingsqft17))) AS DOUBLE) AS value FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'yardbuildingsqft17', 'num_rows_missing', CAST(count(*) FILTER (WHERE (yardbuildingsqft17 IS NULL OR isnan(yardbuildingsqft17))) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'yardbuildingsqft17', 'percent_rows_missing', 100.0 * count(*) FILTER (WHERE (yardbuildingsqft17 IS NULL OR isnan(yardbuildingsqft17))) / count(*) FROM property_records
UNION ALL
SELECT 'info' AS section, 'yearbuilt' AS "column", 'non_null' AS item, CAST(count(*) FILTER (WHERE NOT (yearbuilt IS NULL)) AS DOUBLE) AS value FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'yearbuilt', 'num_rows_missing', CAST(count(*) FILTER (WHERE (yearbuilt IS NULL)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'yearbuilt', 'percent_rows_missing', 100.0 * count(*) FILTER (WHERE (yearbuilt IS NULL)) / count(*) FROM property_records
UNION ALL
SELECT 'info' AS section, 'numberofstories' AS "column", 'non_null' AS item, CAST(count(*) FILTER (WHERE NOT (numberofstories IS NULL OR isnan(numberofstories))) AS DOUBLE) AS value FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'numberofstories', 'num_rows_missing', CAST(count(*) FILTER (WHERE (numberofstories IS NULL OR isnan(numberofstories))) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'numberofstories', 'percent_rows_missing', 100.0 * count(*) FILTER (WHERE (numberofstories IS NULL OR isnan(numberofstories))) / count(*) FROM property_records
UNION ALL
SELECT 'info' AS section, 'fireplaceflag' AS "column", 'non_null' AS item, CAST(count(*) FILTER (WHERE NOT (fireplaceflag IS NULL)) AS DOUBLE) AS value FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'fireplaceflag', 'num_rows_missing', CAST(count(*) FILTER (WHERE (fireplaceflag IS NULL)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'fireplaceflag', 'percent_rows_missing', 100.0 * count(*) FILTER (WHERE (fireplaceflag IS NULL)) / count(*) FROM property_records
UNION ALL
SELECT 'info' AS section, 'structuretaxvaluedollarcnt' AS "column", 'non_null' AS item, CAST(count(*) FILTER (WHERE NOT (structuretaxvaluedollarcnt IS NULL OR isnan(structuretaxvaluedollarcnt))) AS DOUBLE) AS value FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'structuretaxvaluedollarcnt', 'num_rows_missing', CAST(count(*) FILTER (WHERE (structuretaxvaluedollarcnt IS NULL OR isnan(structuretaxvaluedollarcnt))) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'structuretaxvaluedollarcnt', 'percent_rows_missing', 100.0 * count(*) FILTER (WHERE (structuretaxvaluedollarcnt IS NULL OR isnan(structuretaxvaluedollarcnt))) / count(*) FROM property_records
UNION ALL
SELECT 'info' AS section, 'taxvaluedollarcnt' AS "column", 'non_null' AS item, CAST(count(*) FILTER (WHERE NOT (taxvaluedollarcnt IS NULL OR isnan(taxvaluedollarcnt))) AS DOUBLE) AS value FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'taxvaluedollarcnt', 'num_rows_missing', CAST(count(*) FILTER (WHERE (taxvaluedollarcnt IS NULL OR isnan(taxvaluedollarcnt))) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'taxvaluedollarcnt', 'percent_rows_missing', 100.0 * count(*) FILTER (WHERE (taxvaluedollarcnt IS NULL OR isnan(taxvaluedollarcnt))) / count(*) FROM property_records
UNION ALL
SELECT 'info' AS section, 'assessmentyear' AS "column", 'non_null' AS item, CAST(count(*) FILTER (WHERE NOT (assessmentyear IS NULL)) AS DOUBLE) AS value FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'assessmentyear', 'num_rows_missing', CAST(count(*) FILTER (WHERE (assessmentyear IS NULL)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'assessmentyear', 'percent_rows_missing', 100.0 * count(*) FILTER (WHERE (assessmentyear IS NULL)) / count(*) FROM property_records
UNION ALL
SELECT 'info' AS section, 'landtaxvaluedollarcnt' AS "column", 'non_null' AS item, CAST(count(*) FILTER (WHERE NOT (landtaxvaluedollarcnt IS NULL OR isnan(landtaxvaluedollarcnt))) AS DOUBLE) AS value FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'landtaxvaluedollarcnt', 'num_rows_missing', CAST(count(*) FILTER (WHERE (landtaxvaluedollarcnt IS NULL OR isnan(landtaxvaluedollarcnt))) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'landtaxvaluedollarcnt', 'percent_rows_missing', 100.0 * count(*) FILTER (WHERE (landtaxvaluedollarcnt IS NULL OR isnan(landtaxvaluedollarcnt))) / count(*) FROM property_records
UNION ALL
SELECT 'info' AS section, 'taxamount' AS "column", 'non_null' AS item, CAST(count(*) FILTER (WHERE NOT (taxamount IS NULL OR isnan(taxamount))) AS DOUBLE) AS value FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'taxamount', 'num_rows_missing', CAST(count(*) FILTER (WHERE (taxamount IS NULL OR isnan(taxamount))) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'taxamount', 'percent_rows_missing', 100.0 * count(*) FILTER (WHERE (taxamount IS NULL OR isnan(taxamount))) / count(*) FROM property_records
UNION ALL
SELECT 'info' AS section, 'taxdelinquencyflag' AS "column", 'non_null' AS item, CAST(count(*) FILTER (WHERE NOT (taxdelinquencyflag IS NULL)) AS DOUBLE) AS value FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'taxdelinquencyflag', 'num_rows_missing', CAST(count(*) FILTER (WHERE (taxdelinquencyflag IS NULL)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'taxdelinquencyflag', 'percent_rows_missing', 100.0 * count(*) FILTER (WHERE (taxdelinquencyflag IS NULL)) / count(*) FROM property_records
UNION ALL
SELECT 'info' AS section, 'taxdelinquencyyear' AS "column", 'non_null' AS item, CAST(count(*) FILTER (WHERE NOT (taxdelinquencyyear IS NULL)) AS DOUBLE) AS value FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'taxdelinquencyyear', 'num_rows_missing', CAST(count(*) FILTER (WHERE (taxdelinquencyyear IS NULL)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'taxdelinquencyyear', 'percent_rows_missing', 100.0 * count(*) FILTER (WHERE (taxdelinquencyyear IS NULL)) / count(*) FROM property_records
UNION ALL
SELECT 'info' AS section, 'censustractandblock' AS "column", 'non_null' AS item, CAST(count(*) FILTER (WHERE NOT (censustractandblock IS NULL OR isnan(censustractandblock))) AS DOUBLE) AS value FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'censustractandblock', 'num_rows_missing', CAST(count(*) FILTER (WHERE (censustractandblock IS NULL OR isnan(censustractandblock))) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'nulls_by_column', 'censustractandblock', 'percent_rows_missing', 100.0 * count(*) FILTER (WHERE (censustractandblock IS NULL OR isnan(censustractandblock))) / count(*) FROM property_records
UNION ALL
SELECT 'describe', 'parcelid', 'count', CAST(count(CAST(parcelid AS DOUBLE)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'describe', 'parcelid', 'mean', avg(CAST(parcelid AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'parcelid', 'std', stddev_samp(CAST(parcelid AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'parcelid', 'min', min(CAST(parcelid AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'parcelid', '25%', quantile_cont(CAST(parcelid AS DOUBLE), 0.25) FROM property_records
UNION ALL
SELECT 'describe', 'parcelid', '50%', quantile_cont(CAST(parcelid AS DOUBLE), 0.5) FROM property_records
UNION ALL
SELECT 'describe', 'parcelid', '75%', quantile_cont(CAST(parcelid AS DOUBLE), 0.75) FROM property_records
UNION ALL
SELECT 'describe', 'parcelid', 'max', max(CAST(parcelid AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'fips', 'count', CAST(count(CAST(fips AS DOUBLE)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'describe', 'fips', 'mean', avg(CAST(fips AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'fips', 'std', stddev_samp(CAST(fips AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'fips', 'min', min(CAST(fips AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'fips', '25%', quantile_cont(CAST(fips AS DOUBLE), 0.25) FROM property_records
UNION ALL
SELECT 'describe', 'fips', '50%', quantile_cont(CAST(fips AS DOUBLE), 0.5) FROM property_records
UNION ALL
SELECT 'describe', 'fips', '75%', quantile_cont(CAST(fips AS DOUBLE), 0.75) FROM property_records
UNION ALL
SELECT 'describe', 'fips', 'max', max(CAST(fips AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'regionidcounty', 'count', CAST(count(CAST(regionidcounty AS DOUBLE)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'describe', 'regionidcounty', 'mean', avg(CAST(regionidcounty AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'regionidcounty', 'std', stddev_samp(CAST(regionidcounty AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'regionidcounty', 'min', min(CAST(regionidcounty AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'regionidcounty', '25%', quantile_cont(CAST(regionidcounty AS DOUBLE), 0.25) FROM property_records
UNION ALL
SELECT 'describe', 'regionidcounty', '50%', quantile_cont(CAST(regionidcounty AS DOUBLE), 0.5) FROM property_records
UNION ALL
SELECT 'describe', 'regionidcounty', '75%', quantile_cont(CAST(regionidcounty AS DOUBLE), 0.75) FROM property_records
UNION ALL
SELECT 'describe', 'regionidcounty', 'max', max(CAST(regionidcounty AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'airconditioningtypeid', 'count', CAST(count(CAST(airconditioningtypeid AS DOUBLE)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'describe', 'airconditioningtypeid', 'mean', avg(CAST(airconditioningtypeid AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'airconditioningtypeid', 'std', stddev_samp(CAST(airconditioningtypeid AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'airconditioningtypeid', 'min', min(CAST(airconditioningtypeid AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'airconditioningtypeid', '25%', quantile_cont(CAST(airconditioningtypeid AS DOUBLE), 0.25) FROM property_records
UNION ALL
SELECT 'describe', 'airconditioningtypeid', '50%', quantile_cont(CAST(airconditioningtypeid AS DOUBLE), 0.5) FROM property_records
UNION ALL
SELECT 'describe', 'airconditioningtypeid', '75%', quantile_cont(CAST(airconditioningtypeid AS DOUBLE), 0.75) FROM property_records
UNION ALL
SELECT 'describe', 'airconditioningtypeid', 'max', max(CAST(airconditioningtypeid AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'architecturalstyletypeid', 'count', CAST(count(CAST(architecturalstyletypeid AS DOUBLE)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'describe', 'architecturalstyletypeid', 'mean', avg(CAST(architecturalstyletypeid AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'architecturalstyletypeid', 'std', stddev_samp(CAST(architecturalstyletypeid AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'architecturalstyletypeid', 'min', min(CAST(architecturalstyletypeid AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'architecturalstyletypeid', '25%', quantile_cont(CAST(architecturalstyletypeid AS DOUBLE), 0.25) FROM property_records
UNION ALL
SELECT 'describe', 'architecturalstyletypeid', '50%', quantile_cont(CAST(architecturalstyletypeid AS DOUBLE), 0.5) FROM property_records
UNION ALL
SELECT 'describe', 'architecturalstyletypeid', '75%', quantile_cont(CAST(architecturalstyletypeid AS DOUBLE), 0.75) FROM property_records
UNION ALL
SELECT 'describe', 'architecturalstyletypeid', 'max', max(CAST(architecturalstyletypeid AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'basementsqft', 'count', CAST(count(CAST((CASE WHEN isnan(basementsqft) THEN NULL ELSE basementsqft END) AS DOUBLE)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'describe', 'basementsqft', 'mean', avg(CAST((CASE WHEN isnan(basementsqft) THEN NULL ELSE basementsqft END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'basementsqft', 'std', stddev_samp(CAST((CASE WHEN isnan(basementsqft) THEN NULL ELSE basementsqft END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'basementsqft', 'min', min(CAST((CASE WHEN isnan(basementsqft) THEN NULL ELSE basementsqft END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'basementsqft', '25%', quantile_cont(CAST((CASE WHEN isnan(basementsqft) THEN NULL ELSE basementsqft END) AS DOUBLE), 0.25) FROM property_records
UNION ALL
SELECT 'describe', 'basementsqft', '50%', quantile_cont(CAST((CASE WHEN isnan(basementsqft) THEN NULL ELSE basementsqft END) AS DOUBLE), 0.5) FROM property_records
UNION ALL
SELECT 'describe', 'basementsqft', '75%', quantile_cont(CAST((CASE WHEN isnan(basementsqft) THEN NULL ELSE basementsqft END) AS DOUBLE), 0.75) FROM property_records
UNION ALL
SELECT 'describe', 'basementsqft', 'max', max(CAST((CASE WHEN isnan(basementsqft) THEN NULL ELSE basementsqft END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'bathroomcnt', 'count', CAST(count(CAST((CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END) AS DOUBLE)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'describe', 'bathroomcnt', 'mean', avg(CAST((CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'bathroomcnt', 'std', stddev_samp(CAST((CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'bathroomcnt', 'min', min(CAST((CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'bathroomcnt', '25%', quantile_cont(CAST((CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END) AS DOUBLE), 0.25) FROM property_records
UNION ALL
SELECT 'describe', 'bathroomcnt', '50%', quantile_cont(CAST((CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END) AS DOUBLE), 0.5) FROM property_records
UNION ALL
SELECT 'describe', 'bathroomcnt', '75%', quantile_cont(CAST((CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END) AS DOUBLE), 0.75) FROM property_records
UNION ALL
SELECT 'describe', 'bathroomcnt', 'max', max(CAST((CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'bedroomcnt', 'count', CAST(count(CAST((CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END) AS DOUBLE)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'describe', 'bedroomcnt', 'mean', avg(CAST((CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'bedroomcnt', 'std', stddev_samp(CAST((CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'bedroomcnt', 'min', min(CAST((CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'bedroomcnt', '25%', quantile_cont(CAST((CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END) AS DOUBLE), 0.25) FROM property_records
UNION ALL
SELECT 'describe', 'bedroomcnt', '50%', quantile_cont(CAST((CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END) AS DOUBLE), 0.5) FROM property_records
UNION ALL
SELECT 'describe', 'bedroomcnt', '75%', quantile_cont(CAST((CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END) AS DOUBLE), 0.75) FROM property_records
UNION ALL
SELECT 'describe', 'bedroomcnt', 'max', max(CAST((CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'buildingclasstypeid', 'count', CAST(count(CAST(buildingclasstypeid AS DOUBLE)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'describe', 'buildingclasstypeid', 'mean', avg(CAST(buildingclasstypeid AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'buildingclasstypeid', 'std', stddev_samp(CAST(buildingclasstypeid AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'buildingclasstypeid', 'min', min(CAST(buildingclasstypeid AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'buildingclasstypeid', '25%', quantile_cont(CAST(buildingclasstypeid AS DOUBLE), 0.25) FROM property_records
UNION ALL
SELECT 'describe', 'buildingclasstypeid', '50%', quantile_cont(CAST(buildingclasstypeid AS DOUBLE), 0.5) FROM property_records
UNION ALL
SELECT 'describe', 'buildingclasstypeid', '75%', quantile_cont(CAST(buildingclasstypeid AS DOUBLE), 0.75) FROM property_records
UNION ALL
SELECT 'describe', 'buildingclasstypeid', 'max', max(CAST(buildingclasstypeid AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'buildingqualitytypeid', 'count', CAST(count(CAST(buildingqualitytypeid AS DOUBLE)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'describe', 'buildingqualitytypeid', 'mean', avg(CAST(buildingqualitytypeid AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'buildingqualitytypeid', 'std', stddev_samp(CAST(buildingqualitytypeid AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'buildingqualitytypeid', 'min', min(CAST(buildingqualitytypeid AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'buildingqualitytypeid', '25%', quantile_cont(CAST(buildingqualitytypeid AS DOUBLE), 0.25) FROM property_records
UNION ALL
SELECT 'describe', 'buildingqualitytypeid', '50%', quantile_cont(CAST(buildingqualitytypeid AS DOUBLE), 0.5) FROM property_records
UNION ALL
SELECT 'describe', 'buildingqualitytypeid', '75%', quantile_cont(CAST(buildingqualitytypeid AS DOUBLE), 0.75) FROM property_records
UNION ALL
SELECT 'describe', 'buildingqualitytypeid', 'max', max(CAST(buildingqualitytypeid AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'calculatedbathnbr', 'count', CAST(count(CAST((CASE WHEN isnan(calculatedbathnbr) THEN NULL ELSE calculatedbathnbr END) AS DOUBLE)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'describe', 'calculatedbathnbr', 'mean', avg(CAST((CASE WHEN isnan(calculatedbathnbr) THEN NULL ELSE calculatedbathnbr END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'calculatedbathnbr', 'std', stddev_samp(CAST((CASE WHEN isnan(calculatedbathnbr) THEN NULL ELSE calculatedbathnbr END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'calculatedbathnbr', 'min', min(CAST((CASE WHEN isnan(calculatedbathnbr) THEN NULL ELSE calculatedbathnbr END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'calculatedbathnbr', '25%', quantile_cont(CAST((CASE WHEN isnan(calculatedbathnbr) THEN NULL ELSE calculatedbathnbr END) AS DOUBLE), 0.25) FROM property_records
UNION ALL
SELECT 'describe', 'calculatedbathnbr', '50%', quantile_cont(CAST((CASE WHEN isnan(calculatedbathnbr) THEN NULL ELSE calculatedbathnbr END) AS DOUBLE), 0.5) FROM property_records
UNION ALL
SELECT 'describe', 'calculatedbathnbr', '75%', quantile_cont(CAST((CASE WHEN isnan(calculatedbathnbr) THEN NULL ELSE calculatedbathnbr END) AS DOUBLE), 0.75) FROM property_records
UNION ALL
SELECT 'describe', 'calculatedbathnbr', 'max', max(CAST((CASE WHEN isnan(calculatedbathnbr) THEN NULL ELSE calculatedbathnbr END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'decktypeid', 'count', CAST(count(CAST(decktypeid AS DOUBLE)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'describe', 'decktypeid', 'mean', avg(CAST(decktypeid AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'decktypeid', 'std', stddev_samp(CAST(decktypeid AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'decktypeid', 'min', min(CAST(decktypeid AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'decktypeid', '25%', quantile_cont(CAST(decktypeid AS DOUBLE), 0.25) FROM property_records
UNION ALL
SELECT 'describe', 'decktypeid', '50%', quantile_cont(CAST(decktypeid AS DOUBLE), 0.5) FROM property_records
UNION ALL
SELECT 'describe', 'decktypeid', '75%', quantile_cont(CAST(decktypeid AS DOUBLE), 0.75) FROM property_records
UNION ALL
SELECT 'describe', 'decktypeid', 'max', max(CAST(decktypeid AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'calculatedfinishedsquarefeet', 'count', CAST(count(CAST((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END) AS DOUBLE)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'describe', 'calculatedfinishedsquarefeet', 'mean', avg(CAST((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'calculatedfinishedsquarefeet', 'std', stddev_samp(CAST((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'calculatedfinishedsquarefeet', 'min', min(CAST((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'calculatedfinishedsquarefeet', '25%', quantile_cont(CAST((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END) AS DOUBLE), 0.25) FROM property_records
UNION ALL
SELECT 'describe', 'calculatedfinishedsquarefeet', '50%', quantile_cont(CAST((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END) AS DOUBLE), 0.5) FROM property_records
UNION ALL
SELECT 'describe', 'calculatedfinishedsquarefeet', '75%', quantile_cont(CAST((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END) AS DOUBLE), 0.75) FROM property_records
UNION ALL
SELECT 'describe', 'calculatedfinishedsquarefeet', 'max', max(CAST((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'finishedsquarefeet12', 'count', CAST(count(CAST((CASE WHEN isnan(finishedsquarefeet12) THEN NULL ELSE finishedsquarefeet12 END) AS DOUBLE)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'describe', 'finishedsquarefeet12', 'mean', avg(CAST((CASE WHEN isnan(finishedsquarefeet12) THEN NULL ELSE finishedsquarefeet12 END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'finishedsquarefeet12', 'std', stddev_samp(CAST((CASE WHEN isnan(finishedsquarefeet12) THEN NULL ELSE finishedsquarefeet12 END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'finishedsquarefeet12', 'min', min(CAST((CASE WHEN isnan(finishedsquarefeet12) THEN NULL ELSE finishedsquarefeet12 END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'finishedsquarefeet12', '25%', quantile_cont(CAST((CASE WHEN isnan(finishedsquarefeet12) THEN NULL ELSE finishedsquarefeet12 END) AS DOUBLE), 0.25) FROM property_records
UNION ALL
SELECT 'describe', 'finishedsquarefeet12', '50%', quantile_cont(CAST((CASE WHEN isnan(finishedsquarefeet12) THEN NULL ELSE finishedsquarefeet12 END) AS DOUBLE), 0.5) FROM property_records
UNION ALL
SELECT 'describe', 'finishedsquarefeet12', '75%', quantile_cont(CAST((CASE WHEN isnan(finishedsquarefeet12) THEN NULL ELSE finishedsquarefeet12 END) AS DOUBLE), 0.75) FROM property_records
UNION ALL
SELECT 'describe', 'finishedsquarefeet12', 'max', max(CAST((CASE WHEN isnan(finishedsquarefeet12) THEN NULL ELSE finishedsquarefeet12 END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'finishedsquarefeet15', 'count', CAST(count(CAST((CASE WHEN isnan(finishedsquarefeet15) THEN NULL ELSE finishedsquarefeet15 END) AS DOUBLE)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'describe', 'finishedsquarefeet15', 'mean', avg(CAST((CASE WHEN isnan(finishedsquarefeet15) THEN NULL ELSE finishedsquarefeet15 END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'finishedsquarefeet15', 'std', stddev_samp(CAST((CASE WHEN isnan(finishedsquarefeet15) THEN NULL ELSE finishedsquarefeet15 END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'finishedsquarefeet15', 'min', min(CAST((CASE WHEN isnan(finishedsquarefeet15) THEN NULL ELSE finishedsquarefeet15 END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'finishedsquarefeet15', '25%', quantile_cont(CAST((CASE WHEN isnan(finishedsquarefeet15) THEN NULL ELSE finishedsquarefeet15 END) AS DOUBLE), 0.25) FROM property_records
UNION ALL
SELECT 'describe', 'finishedsquarefeet15', '50%', quantile_cont(CAST((CASE WHEN isnan(finishedsquarefeet15) THEN NULL ELSE finishedsquarefeet15 END) AS DOUBLE), 0.5) FROM property_records
UNION ALL
SELECT 'describe', 'finishedsquarefeet15', '75%', quantile_cont(CAST((CASE WHEN isnan(finishedsquarefeet15) THEN NULL ELSE finishedsquarefeet15 END) AS DOUBLE), 0.75) FROM property_records
UNION ALL
SELECT 'describe', 'finishedsquarefeet15', 'max', max(CAST((CASE WHEN isnan(finishedsquarefeet15) THEN NULL ELSE finishedsquarefeet15 END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'finishedsquarefeet50', 'count', CAST(count(CAST((CASE WHEN isnan(finishedsquarefeet50) THEN NULL ELSE finishedsquarefeet50 END) AS DOUBLE)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'describe', 'finishedsquarefeet50', 'mean', avg(CAST((CASE WHEN isnan(finishedsquarefeet50) THEN NULL ELSE finishedsquarefeet50 END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'finishedsquarefeet50', 'std', stddev_samp(CAST((CASE WHEN isnan(finishedsquarefeet50) THEN NULL ELSE finishedsquarefeet50 END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'finishedsquarefeet50', 'min', min(CAST((CASE WHEN isnan(finishedsquarefeet50) THEN NULL ELSE finishedsquarefeet50 END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'finishedsquarefeet50', '25%', quantile_cont(CAST((CASE WHEN isnan(finishedsquarefeet50) THEN NULL ELSE finishedsquarefeet50 END) AS DOUBLE), 0.25) FROM property_records
UNION ALL
SELECT 'describe', 'finishedsquarefeet50', '50%', quantile_cont(CAST((CASE WHEN isnan(finishedsquarefeet50) THEN NULL ELSE finishedsquarefeet50 END) AS DOUBLE), 0.5) FROM property_records
UNION ALL
SELECT 'describe', 'finishedsquarefeet50', '75%', quantile_cont(CAST((CASE WHEN isnan(finishedsquarefeet50) THEN NULL ELSE finishedsquarefeet50 END) AS DOUBLE), 0.75) FROM property_records
UNION ALL
SELECT 'describe', 'finishedsquarefeet50', 'max', max(CAST((CASE WHEN isnan(finishedsquarefeet50) THEN NULL ELSE finishedsquarefeet50 END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'fireplacecnt', 'count', CAST(count(CAST((CASE WHEN isnan(fireplacecnt) THEN NULL ELSE fireplacecnt END) AS DOUBLE)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'describe', 'fireplacecnt', 'mean', avg(CAST((CASE WHEN isnan(fireplacecnt) THEN NULL ELSE fireplacecnt END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'fireplacecnt', 'std', stddev_samp(CAST((CASE WHEN isnan(fireplacecnt) THEN NULL ELSE fireplacecnt END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'fireplacecnt', 'min', min(CAST((CASE WHEN isnan(fireplacecnt) THEN NULL ELSE fireplacecnt END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'fireplacecnt', '25%', quantile_cont(CAST((CASE WHEN isnan(fireplacecnt) THEN NULL ELSE fireplacecnt END) AS DOUBLE), 0.25) FROM property_records
UNION ALL
SELECT 'describe', 'fireplacecnt', '50%', quantile_cont(CAST((CASE WHEN isnan(fireplacecnt) THEN NULL ELSE fireplacecnt END) AS DOUBLE), 0.5) FROM property_records
UNION ALL
SELECT 'describe', 'fireplacecnt', '75%', quantile_cont(CAST((CASE WHEN isnan(fireplacecnt) THEN NULL ELSE fireplacecnt END) AS DOUBLE), 0.75) FROM property_records
UNION ALL
SELECT 'describe', 'fireplacecnt', 'max', max(CAST((CASE WHEN isnan(fireplacecnt) THEN NULL ELSE fireplacecnt END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'fullbathcnt', 'count', CAST(count(CAST((CASE WHEN isnan(fullbathcnt) THEN NULL ELSE fullbathcnt END) AS DOUBLE)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'describe', 'fullbathcnt', 'mean', avg(CAST((CASE WHEN isnan(fullbathcnt) THEN NULL ELSE fullbathcnt END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'fullbathcnt', 'std', stddev_samp(CAST((CASE WHEN isnan(fullbathcnt) THEN NULL ELSE fullbathcnt END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'fullbathcnt', 'min', min(CAST((CASE WHEN isnan(fullbathcnt) THEN NULL ELSE fullbathcnt END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'fullbathcnt', '25%', quantile_cont(CAST((CASE WHEN isnan(fullbathcnt) THEN NULL ELSE fullbathcnt END) AS DOUBLE), 0.25) FROM property_records
UNION ALL
SELECT 'describe', 'fullbathcnt', '50%', quantile_cont(CAST((CASE WHEN isnan(fullbathcnt) THEN NULL ELSE fullbathcnt END) AS DOUBLE), 0.5) FROM property_records
UNION ALL
SELECT 'describe', 'fullbathcnt', '75%', quantile_cont(CAST((CASE WHEN isnan(fullbathcnt) THEN NULL ELSE fullbathcnt END) AS DOUBLE), 0.75) FROM property_records
UNION ALL
SELECT 'describe', 'fullbathcnt', 'max', max(CAST((CASE WHEN isnan(fullbathcnt) THEN NULL ELSE fullbathcnt END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'garagecarcnt', 'count', CAST(count(CAST((CASE WHEN isnan(garagecarcnt) THEN NULL ELSE garagecarcnt END) AS DOUBLE)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'describe', 'garagecarcnt', 'mean', avg(CAST((CASE WHEN isnan(garagecarcnt) THEN NULL ELSE garagecarcnt END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'garagecarcnt', 'std', stddev_samp(CAST((CASE WHEN isnan(garagecarcnt) THEN NULL ELSE garagecarcnt END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'garagecarcnt', 'min', min(CAST((CASE WHEN isnan(garagecarcnt) THEN NULL ELSE garagecarcnt END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'garagecarcnt', '25%', quantile_cont(CAST((CASE WHEN isnan(garagecarcnt) THEN NULL ELSE garagecarcnt END) AS DOUBLE), 0.25) FROM property_records
UNION ALL
SELECT 'describe', 'garagecarcnt', '50%', quantile_cont(CAST((CASE WHEN isnan(garagecarcnt) THEN NULL ELSE garagecarcnt END) AS DOUBLE), 0.5) FROM property_records
UNION ALL
SELECT 'describe', 'garagecarcnt', '75%', quantile_cont(CAST((CASE WHEN isnan(garagecarcnt) THEN NULL ELSE garagecarcnt END) AS DOUBLE), 0.75) FROM property_records
UNION ALL
SELECT 'describe', 'garagecarcnt', 'max', max(CAST((CASE WHEN isnan(garagecarcnt) THEN NULL ELSE garagecarcnt END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'garagetotalsqft', 'count', CAST(count(CAST((CASE WHEN isnan(garagetotalsqft) THEN NULL ELSE garagetotalsqft END) AS DOUBLE)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'describe', 'garagetotalsqft', 'mean', avg(CAST((CASE WHEN isnan(garagetotalsqft) THEN NULL ELSE garagetotalsqft END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'garagetotalsqft', 'std', stddev_samp(CAST((CASE WHEN isnan(garagetotalsqft) THEN NULL ELSE garagetotalsqft END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'garagetotalsqft', 'min', min(CAST((CASE WHEN isnan(garagetotalsqft) THEN NULL ELSE garagetotalsqft END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'garagetotalsqft', '25%', quantile_cont(CAST((CASE WHEN isnan(garagetotalsqft) THEN NULL ELSE garagetotalsqft END) AS DOUBLE), 0.25) FROM property_records
UNION ALL
SELECT 'describe', 'garagetotalsqft', '50%', quantile_cont(CAST((CASE WHEN isnan(garagetotalsqft) THEN NULL ELSE garagetotalsqft END) AS DOUBLE), 0.5) FROM property_records
UNION ALL
SELECT 'describe', 'garagetotalsqft', '75%', quantile_cont(CAST((CASE WHEN isnan(garagetotalsqft) THEN NULL ELSE garagetotalsqft END) AS DOUBLE), 0.75) FROM property_records
UNION ALL
SELECT 'describe', 'garagetotalsqft', 'max', max(CAST((CASE WHEN isnan(garagetotalsqft) THEN NULL ELSE garagetotalsqft END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'heatingorsystemtypeid', 'count', CAST(count(CAST(heatingorsystemtypeid AS DOUBLE)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'describe', 'heatingorsystemtypeid', 'mean', avg(CAST(heatingorsystemtypeid AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'heatingorsystemtypeid', 'std', stddev_samp(CAST(heatingorsystemtypeid AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'heatingorsystemtypeid', 'min', min(CAST(heatingorsystemtypeid AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'heatingorsystemtypeid', '25%', quantile_cont(CAST(heatingorsystemtypeid AS DOUBLE), 0.25) FROM property_records
UNION ALL
SELECT 'describe', 'heatingorsystemtypeid', '50%', quantile_cont(CAST(heatingorsystemtypeid AS DOUBLE), 0.5) FROM property_records
UNION ALL
SELECT 'describe', 'heatingorsystemtypeid', '75%', quantile_cont(CAST(heatingorsystemtypeid AS DOUBLE), 0.75) FROM property_records
UNION ALL
SELECT 'describe', 'heatingorsystemtypeid', 'max', max(CAST(heatingorsystemtypeid AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'latitude', 'count', CAST(count(CAST((CASE WHEN isnan(latitude) THEN NULL ELSE latitude END) AS DOUBLE)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'describe', 'latitude', 'mean', avg(CAST((CASE WHEN isnan(latitude) THEN NULL ELSE latitude END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'latitude', 'std', stddev_samp(CAST((CASE WHEN isnan(latitude) THEN NULL ELSE latitude END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'latitude', 'min', min(CAST((CASE WHEN isnan(latitude) THEN NULL ELSE latitude END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'latitude', '25%', quantile_cont(CAST((CASE WHEN isnan(latitude) THEN NULL ELSE latitude END) AS DOUBLE), 0.25) FROM property_records
UNION ALL
SELECT 'describe', 'latitude', '50%', quantile_cont(CAST((CASE WHEN isnan(latitude) THEN NULL ELSE latitude END) AS DOUBLE), 0.5) FROM property_records
UNION ALL
SELECT 'describe', 'latitude', '75%', quantile_cont(CAST((CASE WHEN isnan(latitude) THEN NULL ELSE latitude END) AS DOUBLE), 0.75) FROM property_records
UNION ALL
SELECT 'describe', 'latitude', 'max', max(CAST((CASE WHEN isnan(latitude) THEN NULL ELSE latitude END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'longitude', 'count', CAST(count(CAST((CASE WHEN isnan(longitude) THEN NULL ELSE longitude END) AS DOUBLE)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'describe', 'longitude', 'mean', avg(CAST((CASE WHEN isnan(longitude) THEN NULL ELSE longitude END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'longitude', 'std', stddev_samp(CAST((CASE WHEN isnan(longitude) THEN NULL ELSE longitude END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'longitude', 'min', min(CAST((CASE WHEN isnan(longitude) THEN NULL ELSE longitude END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'longitude', '25%', quantile_cont(CAST((CASE WHEN isnan(longitude) THEN NULL ELSE longitude END) AS DOUBLE), 0.25) FROM property_records
UNION ALL
SELECT 'describe', 'longitude', '50%', quantile_cont(CAST((CASE WHEN isnan(longitude) THEN NULL ELSE longitude END) AS DOUBLE), 0.5) FROM property_records
UNION ALL
SELECT 'describe', 'longitude', '75%', quantile_cont(CAST((CASE WHEN isnan(longitude) THEN NULL ELSE longitude END) AS DOUBLE), 0.75) FROM property_records
UNION ALL
SELECT 'describe', 'longitude', 'max', max(CAST((CASE WHEN isnan(longitude) THEN NULL ELSE longitude END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'lotsizesquarefeet', 'count', CAST(count(CAST((CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END) AS DOUBLE)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'describe', 'lotsizesquarefeet', 'mean', avg(CAST((CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'lotsizesquarefeet', 'std', stddev_samp(CAST((CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'lotsizesquarefeet', 'min', min(CAST((CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'lotsizesquarefeet', '25%', quantile_cont(CAST((CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END) AS DOUBLE), 0.25) FROM property_records
UNION ALL
SELECT 'describe', 'lotsizesquarefeet', '50%', quantile_cont(CAST((CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END) AS DOUBLE), 0.5) FROM property_records
UNION ALL
SELECT 'describe', 'lotsizesquarefeet', '75%', quantile_cont(CAST((CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END) AS DOUBLE), 0.75) FROM property_records
UNION ALL
SELECT 'describe', 'lotsizesquarefeet', 'max', max(CAST((CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'poolcnt', 'count', CAST(count(CAST((CASE WHEN isnan(poolcnt) THEN NULL ELSE poolcnt END) AS DOUBLE)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'describe', 'poolcnt', 'mean', avg(CAST((CASE WHEN isnan(poolcnt) THEN NULL ELSE poolcnt END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'poolcnt', 'std', stddev_samp(CAST((CASE WHEN isnan(poolcnt) THEN NULL ELSE poolcnt END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'poolcnt', 'min', min(CAST((CASE WHEN isnan(poolcnt) THEN NULL ELSE poolcnt END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'poolcnt', '25%', quantile_cont(CAST((CASE WHEN isnan(poolcnt) THEN NULL ELSE poolcnt END) AS DOUBLE), 0.25) FROM property_records
UNION ALL
SELECT 'describe', 'poolcnt', '50%', quantile_cont(CAST((CASE WHEN isnan(poolcnt) THEN NULL ELSE poolcnt END) AS DOUBLE), 0.5) FROM property_records
UNION ALL
SELECT 'describe', 'poolcnt', '75%', quantile_cont(CAST((CASE WHEN isnan(poolcnt) THEN NULL ELSE poolcnt END) AS DOUBLE), 0.75) FROM property_records
UNION ALL
SELECT 'describe', 'poolcnt', 'max', max(CAST((CASE WHEN isnan(poolcnt) THEN NULL ELSE poolcnt END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'poolsizesum', 'count', CAST(count(CAST((CASE WHEN isnan(poolsizesum) THEN NULL ELSE poolsizesum END) AS DOUBLE)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'describe', 'poolsizesum', 'mean', avg(CAST((CASE WHEN isnan(poolsizesum) THEN NULL ELSE poolsizesum END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'poolsizesum', 'std', stddev_samp(CAST((CASE WHEN isnan(poolsizesum) THEN NULL ELSE poolsizesum END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'poolsizesum', 'min', min(CAST((CASE WHEN isnan(poolsizesum) THEN NULL ELSE poolsizesum END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'poolsizesum', '25%', quantile_cont(CAST((CASE WHEN isnan(poolsizesum) THEN NULL ELSE poolsizesum END) AS DOUBLE), 0.25) FROM property_records
UNION ALL
SELECT 'describe', 'poolsizesum', '50%', quantile_cont(CAST((CASE WHEN isnan(poolsizesum) THEN NULL ELSE poolsizesum END) AS DOUBLE), 0.5) FROM property_records
UNION ALL
SELECT 'describe', 'poolsizesum', '75%', quantile_cont(CAST((CASE WHEN isnan(poolsizesum) THEN NULL ELSE poolsizesum END) AS DOUBLE), 0.75) FROM property_records
UNION ALL
SELECT 'describe', 'poolsizesum', 'max', max(CAST((CASE WHEN isnan(poolsizesum) THEN NULL ELSE poolsizesum END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'propertylandusetypeid', 'count', CAST(count(CAST(propertylandusetypeid AS DOUBLE)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'describe', 'propertylandusetypeid', 'mean', avg(CAST(propertylandusetypeid AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'propertylandusetypeid', 'std', stddev_samp(CAST(propertylandusetypeid AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'propertylandusetypeid', 'min', min(CAST(propertylandusetypeid AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'propertylandusetypeid', '25%', quantile_cont(CAST(propertylandusetypeid AS DOUBLE), 0.25) FROM property_records
UNION ALL
SELECT 'describe', 'propertylandusetypeid', '50%', quantile_cont(CAST(propertylandusetypeid AS DOUBLE), 0.5) FROM property_records
UNION ALL
SELECT 'describe', 'propertylandusetypeid', '75%', quantile_cont(CAST(propertylandusetypeid AS DOUBLE), 0.75) FROM property_records
UNION ALL
SELECT 'describe', 'propertylandusetypeid', 'max', max(CAST(propertylandusetypeid AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'rawcensustractandblock', 'count', CAST(count(CAST((CASE WHEN isnan(rawcensustractandblock) THEN NULL ELSE rawcensustractandblock END) AS DOUBLE)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'describe', 'rawcensustractandblock', 'mean', avg(CAST((CASE WHEN isnan(rawcensustractandblock) THEN NULL ELSE rawcensustractandblock END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'rawcensustractandblock', 'std', stddev_samp(CAST((CASE WHEN isnan(rawcensustractandblock) THEN NULL ELSE rawcensustractandblock END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'rawcensustractandblock', 'min', min(CAST((CASE WHEN isnan(rawcensustractandblock) THEN NULL ELSE rawcensustractandblock END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'rawcensustractandblock', '25%', quantile_cont(CAST((CASE WHEN isnan(rawcensustractandblock) THEN NULL ELSE rawcensustractandblock END) AS DOUBLE), 0.25) FROM property_records
UNION ALL
SELECT 'describe', 'rawcensustractandblock', '50%', quantile_cont(CAST((CASE WHEN isnan(rawcensustractandblock) THEN NULL ELSE rawcensustractandblock END) AS DOUBLE), 0.5) FROM property_records
UNION ALL
SELECT 'describe', 'rawcensustractandblock', '75%', quantile_cont(CAST((CASE WHEN isnan(rawcensustractandblock) THEN NULL ELSE rawcensustractandblock END) AS DOUBLE), 0.75) FROM property_records
UNION ALL
SELECT 'describe', 'rawcensustractandblock', 'max', max(CAST((CASE WHEN isnan(rawcensustractandblock) THEN NULL ELSE rawcensustractandblock END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'regionidcity', 'count', CAST(count(CAST(regionidcity AS DOUBLE)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'describe', 'regionidcity', 'mean', avg(CAST(regionidcity AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'regionidcity', 'std', stddev_samp(CAST(regionidcity AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'regionidcity', 'min', min(CAST(regionidcity AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'regionidcity', '25%', quantile_cont(CAST(regionidcity AS DOUBLE), 0.25) FROM property_records
UNION ALL
SELECT 'describe', 'regionidcity', '50%', quantile_cont(CAST(regionidcity AS DOUBLE), 0.5) FROM property_records
UNION ALL
SELECT 'describe', 'regionidcity', '75%', quantile_cont(CAST(regionidcity AS DOUBLE), 0.75) FROM property_records
UNION ALL
SELECT 'describe', 'regionidcity', 'max', max(CAST(regionidcity AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'regionidneighborhood', 'count', CAST(count(CAST(regionidneighborhood AS DOUBLE)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'describe', 'regionidneighborhood', 'mean', avg(CAST(regionidneighborhood AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'regionidneighborhood', 'std', stddev_samp(CAST(regionidneighborhood AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'regionidneighborhood', 'min', min(CAST(regionidneighborhood AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'regionidneighborhood', '25%', quantile_cont(CAST(regionidneighborhood AS DOUBLE), 0.25) FROM property_records
UNION ALL
SELECT 'describe', 'regionidneighborhood', '50%', quantile_cont(CAST(regionidneighborhood AS DOUBLE), 0.5) FROM property_records
UNION ALL
SELECT 'describe', 'regionidneighborhood', '75%', quantile_cont(CAST(regionidneighborhood AS DOUBLE), 0.75) FROM property_records
UNION ALL
SELECT 'describe', 'regionidneighborhood', 'max', max(CAST(regionidneighborhood AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'regionidzip', 'count', CAST(count(CAST(regionidzip AS DOUBLE)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'describe', 'regionidzip', 'mean', avg(CAST(regionidzip AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'regionidzip', 'std', stddev_samp(CAST(regionidzip AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'regionidzip', 'min', min(CAST(regionidzip AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'regionidzip', '25%', quantile_cont(CAST(regionidzip AS DOUBLE), 0.25) FROM property_records
UNION ALL
SELECT 'describe', 'regionidzip', '50%', quantile_cont(CAST(regionidzip AS DOUBLE), 0.5) FROM property_records
UNION ALL
SELECT 'describe', 'regionidzip', '75%', quantile_cont(CAST(regionidzip AS DOUBLE), 0.75) FROM property_records
UNION ALL
SELECT 'describe', 'regionidzip', 'max', max(CAST(regionidzip AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'roomcnt', 'count', CAST(count(CAST((CASE WHEN isnan(roomcnt) THEN NULL ELSE roomcnt END) AS DOUBLE)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'describe', 'roomcnt', 'mean', avg(CAST((CASE WHEN isnan(roomcnt) THEN NULL ELSE roomcnt END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'roomcnt', 'std', stddev_samp(CAST((CASE WHEN isnan(roomcnt) THEN NULL ELSE roomcnt END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'roomcnt', 'min', min(CAST((CASE WHEN isnan(roomcnt) THEN NULL ELSE roomcnt END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'roomcnt', '25%', quantile_cont(CAST((CASE WHEN isnan(roomcnt) THEN NULL ELSE roomcnt END) AS DOUBLE), 0.25) FROM property_records
UNION ALL
SELECT 'describe', 'roomcnt', '50%', quantile_cont(CAST((CASE WHEN isnan(roomcnt) THEN NULL ELSE roomcnt END) AS DOUBLE), 0.5) FROM property_records
UNION ALL
SELECT 'describe', 'roomcnt', '75%', quantile_cont(CAST((CASE WHEN isnan(roomcnt) THEN NULL ELSE roomcnt END) AS DOUBLE), 0.75) FROM property_records
UNION ALL
SELECT 'describe', 'roomcnt', 'max', max(CAST((CASE WHEN isnan(roomcnt) THEN NULL ELSE roomcnt END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'storytypeid', 'count', CAST(count(CAST(storytypeid AS DOUBLE)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'describe', 'storytypeid', 'mean', avg(CAST(storytypeid AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'storytypeid', 'std', stddev_samp(CAST(storytypeid AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'storytypeid', 'min', min(CAST(storytypeid AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'storytypeid', '25%', quantile_cont(CAST(storytypeid AS DOUBLE), 0.25) FROM property_records
UNION ALL
SELECT 'describe', 'storytypeid', '50%', quantile_cont(CAST(storytypeid AS DOUBLE), 0.5) FROM property_records
UNION ALL
SELECT 'describe', 'storytypeid', '75%', quantile_cont(CAST(storytypeid AS DOUBLE), 0.75) FROM property_records
UNION ALL
SELECT 'describe', 'storytypeid', 'max', max(CAST(storytypeid AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'threequarterbathnbr', 'count', CAST(count(CAST((CASE WHEN isnan(threequarterbathnbr) THEN NULL ELSE threequarterbathnbr END) AS DOUBLE)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'describe', 'threequarterbathnbr', 'mean', avg(CAST((CASE WHEN isnan(threequarterbathnbr) THEN NULL ELSE threequarterbathnbr END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'threequarterbathnbr', 'std', stddev_samp(CAST((CASE WHEN isnan(threequarterbathnbr) THEN NULL ELSE threequarterbathnbr END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'threequarterbathnbr', 'min', min(CAST((CASE WHEN isnan(threequarterbathnbr) THEN NULL ELSE threequarterbathnbr END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'threequarterbathnbr', '25%', quantile_cont(CAST((CASE WHEN isnan(threequarterbathnbr) THEN NULL ELSE threequarterbathnbr END) AS DOUBLE), 0.25) FROM property_records
UNION ALL
SELECT 'describe', 'threequarterbathnbr', '50%', quantile_cont(CAST((CASE WHEN isnan(threequarterbathnbr) THEN NULL ELSE threequarterbathnbr END) AS DOUBLE), 0.5) FROM property_records
UNION ALL
SELECT 'describe', 'threequarterbathnbr', '75%', quantile_cont(CAST((CASE WHEN isnan(threequarterbathnbr) THEN NULL ELSE threequarterbathnbr END) AS DOUBLE), 0.75) FROM property_records
UNION ALL
SELECT 'describe', 'threequarterbathnbr', 'max', max(CAST((CASE WHEN isnan(threequarterbathnbr) THEN NULL ELSE threequarterbathnbr END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'typeconstructiontypeid', 'count', CAST(count(CAST(typeconstructiontypeid AS DOUBLE)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'describe', 'typeconstructiontypeid', 'mean', avg(CAST(typeconstructiontypeid AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'typeconstructiontypeid', 'std', stddev_samp(CAST(typeconstructiontypeid AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'typeconstructiontypeid', 'min', min(CAST(typeconstructiontypeid AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'typeconstructiontypeid', '25%', quantile_cont(CAST(typeconstructiontypeid AS DOUBLE), 0.25) FROM property_records
UNION ALL
SELECT 'describe', 'typeconstructiontypeid', '50%', quantile_cont(CAST(typeconstructiontypeid AS DOUBLE), 0.5) FROM property_records
UNION ALL
SELECT 'describe', 'typeconstructiontypeid', '75%', quantile_cont(CAST(typeconstructiontypeid AS DOUBLE), 0.75) FROM property_records
UNION ALL
SELECT 'describe', 'typeconstructiontypeid', 'max', max(CAST(typeconstructiontypeid AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'unitcnt', 'count', CAST(count(CAST((CASE WHEN isnan(unitcnt) THEN NULL ELSE unitcnt END) AS DOUBLE)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'describe', 'unitcnt', 'mean', avg(CAST((CASE WHEN isnan(unitcnt) THEN NULL ELSE unitcnt END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'unitcnt', 'std', stddev_samp(CAST((CASE WHEN isnan(unitcnt) THEN NULL ELSE unitcnt END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'unitcnt', 'min', min(CAST((CASE WHEN isnan(unitcnt) THEN NULL ELSE unitcnt END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'unitcnt', '25%', quantile_cont(CAST((CASE WHEN isnan(unitcnt) THEN NULL ELSE unitcnt END) AS DOUBLE), 0.25) FROM property_records
UNION ALL
SELECT 'describe', 'unitcnt', '50%', quantile_cont(CAST((CASE WHEN isnan(unitcnt) THEN NULL ELSE unitcnt END) AS DOUBLE), 0.5) FROM property_records
UNION ALL
SELECT 'describe', 'unitcnt', '75%', quantile_cont(CAST((CASE WHEN isnan(unitcnt) THEN NULL ELSE unitcnt END) AS DOUBLE), 0.75) FROM property_records
UNION ALL
SELECT 'describe', 'unitcnt', 'max', max(CAST((CASE WHEN isnan(unitcnt) THEN NULL ELSE unitcnt END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'yardbuildingsqft17', 'count', CAST(count(CAST((CASE WHEN isnan(yardbuildingsqft17) THEN NULL ELSE yardbuildingsqft17 END) AS DOUBLE)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'describe', 'yardbuildingsqft17', 'mean', avg(CAST((CASE WHEN isnan(yardbuildingsqft17) THEN NULL ELSE yardbuildingsqft17 END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'yardbuildingsqft17', 'std', stddev_samp(CAST((CASE WHEN isnan(yardbuildingsqft17) THEN NULL ELSE yardbuildingsqft17 END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'yardbuildingsqft17', 'min', min(CAST((CASE WHEN isnan(yardbuildingsqft17) THEN NULL ELSE yardbuildingsqft17 END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'yardbuildingsqft17', '25%', quantile_cont(CAST((CASE WHEN isnan(yardbuildingsqft17) THEN NULL ELSE yardbuildingsqft17 END) AS DOUBLE), 0.25) FROM property_records
UNION ALL
SELECT 'describe', 'yardbuildingsqft17', '50%', quantile_cont(CAST((CASE WHEN isnan(yardbuildingsqft17) THEN NULL ELSE yardbuildingsqft17 END) AS DOUBLE), 0.5) FROM property_records
UNION ALL
SELECT 'describe', 'yardbuildingsqft17', '75%', quantile_cont(CAST((CASE WHEN isnan(yardbuildingsqft17) THEN NULL ELSE yardbuildingsqft17 END) AS DOUBLE), 0.75) FROM property_records
UNION ALL
SELECT 'describe', 'yardbuildingsqft17', 'max', max(CAST((CASE WHEN isnan(yardbuildingsqft17) THEN NULL ELSE yardbuildingsqft17 END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'yearbuilt', 'count', CAST(count(CAST(yearbuilt AS DOUBLE)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'describe', 'yearbuilt', 'mean', avg(CAST(yearbuilt AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'yearbuilt', 'std', stddev_samp(CAST(yearbuilt AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'yearbuilt', 'min', min(CAST(yearbuilt AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'yearbuilt', '25%', quantile_cont(CAST(yearbuilt AS DOUBLE), 0.25) FROM property_records
UNION ALL
SELECT 'describe', 'yearbuilt', '50%', quantile_cont(CAST(yearbuilt AS DOUBLE), 0.5) FROM property_records
UNION ALL
SELECT 'describe', 'yearbuilt', '75%', quantile_cont(CAST(yearbuilt AS DOUBLE), 0.75) FROM property_records
UNION ALL
SELECT 'describe', 'yearbuilt', 'max', max(CAST(yearbuilt AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'numberofstories', 'count', CAST(count(CAST((CASE WHEN isnan(numberofstories) THEN NULL ELSE numberofstories END) AS DOUBLE)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'describe', 'numberofstories', 'mean', avg(CAST((CASE WHEN isnan(numberofstories) THEN NULL ELSE numberofstories END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'numberofstories', 'std', stddev_samp(CAST((CASE WHEN isnan(numberofstories) THEN NULL ELSE numberofstories END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'numberofstories', 'min', min(CAST((CASE WHEN isnan(numberofstories) THEN NULL ELSE numberofstories END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'numberofstories', '25%', quantile_cont(CAST((CASE WHEN isnan(numberofstories) THEN NULL ELSE numberofstories END) AS DOUBLE), 0.25) FROM property_records
UNION ALL
SELECT 'describe', 'numberofstories', '50%', quantile_cont(CAST((CASE WHEN isnan(numberofstories) THEN NULL ELSE numberofstories END) AS DOUBLE), 0.5) FROM property_records
UNION ALL
SELECT 'describe', 'numberofstories', '75%', quantile_cont(CAST((CASE WHEN isnan(numberofstories) THEN NULL ELSE numberofstories END) AS DOUBLE), 0.75) FROM property_records
UNION ALL
SELECT 'describe', 'numberofstories', 'max', max(CAST((CASE WHEN isnan(numberofstories) THEN NULL ELSE numberofstories END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'structuretaxvaluedollarcnt', 'count', CAST(count(CAST((CASE WHEN isnan(structuretaxvaluedollarcnt) THEN NULL ELSE structuretaxvaluedollarcnt END) AS DOUBLE)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'describe', 'structuretaxvaluedollarcnt', 'mean', avg(CAST((CASE WHEN isnan(structuretaxvaluedollarcnt) THEN NULL ELSE structuretaxvaluedollarcnt END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'structuretaxvaluedollarcnt', 'std', stddev_samp(CAST((CASE WHEN isnan(structuretaxvaluedollarcnt) THEN NULL ELSE structuretaxvaluedollarcnt END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'structuretaxvaluedollarcnt', 'min', min(CAST((CASE WHEN isnan(structuretaxvaluedollarcnt) THEN NULL ELSE structuretaxvaluedollarcnt END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'structuretaxvaluedollarcnt', '25%', quantile_cont(CAST((CASE WHEN isnan(structuretaxvaluedollarcnt) THEN NULL ELSE structuretaxvaluedollarcnt END) AS DOUBLE), 0.25) FROM property_records
UNION ALL
SELECT 'describe', 'structuretaxvaluedollarcnt', '50%', quantile_cont(CAST((CASE WHEN isnan(structuretaxvaluedollarcnt) THEN NULL ELSE structuretaxvaluedollarcnt END) AS DOUBLE), 0.5) FROM property_records
UNION ALL
SELECT 'describe', 'structuretaxvaluedollarcnt', '75%', quantile_cont(CAST((CASE WHEN isnan(structuretaxvaluedollarcnt) THEN NULL ELSE structuretaxvaluedollarcnt END) AS DOUBLE), 0.75) FROM property_records
UNION ALL
SELECT 'describe', 'structuretaxvaluedollarcnt', 'max', max(CAST((CASE WHEN isnan(structuretaxvaluedollarcnt) THEN NULL ELSE structuretaxvaluedollarcnt END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'taxvaluedollarcnt', 'count', CAST(count(CAST((CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END) AS DOUBLE)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'describe', 'taxvaluedollarcnt', 'mean', avg(CAST((CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'taxvaluedollarcnt', 'std', stddev_samp(CAST((CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'taxvaluedollarcnt', 'min', min(CAST((CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'taxvaluedollarcnt', '25%', quantile_cont(CAST((CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END) AS DOUBLE), 0.25) FROM property_records
UNION ALL
SELECT 'describe', 'taxvaluedollarcnt', '50%', quantile_cont(CAST((CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END) AS DOUBLE), 0.5) FROM property_records
UNION ALL
SELECT 'describe', 'taxvaluedollarcnt', '75%', quantile_cont(CAST((CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END) AS DOUBLE), 0.75) FROM property_records
UNION ALL
SELECT 'describe', 'taxvaluedollarcnt', 'max', max(CAST((CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'assessmentyear', 'count', CAST(count(CAST(assessmentyear AS DOUBLE)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'describe', 'assessmentyear', 'mean', avg(CAST(assessmentyear AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'assessmentyear', 'std', stddev_samp(CAST(assessmentyear AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'assessmentyear', 'min', min(CAST(assessmentyear AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'assessmentyear', '25%', quantile_cont(CAST(assessmentyear AS DOUBLE), 0.25) FROM property_records
UNION ALL
SELECT 'describe', 'assessmentyear', '50%', quantile_cont(CAST(assessmentyear AS DOUBLE), 0.5) FROM property_records
UNION ALL
SELECT 'describe', 'assessmentyear', '75%', quantile_cont(CAST(assessmentyear AS DOUBLE), 0.75) FROM property_records
UNION ALL
SELECT 'describe', 'assessmentyear', 'max', max(CAST(assessmentyear AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'landtaxvaluedollarcnt', 'count', CAST(count(CAST((CASE WHEN isnan(landtaxvaluedollarcnt) THEN NULL ELSE landtaxvaluedollarcnt END) AS DOUBLE)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'describe', 'landtaxvaluedollarcnt', 'mean', avg(CAST((CASE WHEN isnan(landtaxvaluedollarcnt) THEN NULL ELSE landtaxvaluedollarcnt END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'landtaxvaluedollarcnt', 'std', stddev_samp(CAST((CASE WHEN isnan(landtaxvaluedollarcnt) THEN NULL ELSE landtaxvaluedollarcnt END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'landtaxvaluedollarcnt', 'min', min(CAST((CASE WHEN isnan(landtaxvaluedollarcnt) THEN NULL ELSE landtaxvaluedollarcnt END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'landtaxvaluedollarcnt', '25%', quantile_cont(CAST((CASE WHEN isnan(landtaxvaluedollarcnt) THEN NULL ELSE landtaxvaluedollarcnt END) AS DOUBLE), 0.25) FROM property_records
UNION ALL
SELECT 'describe', 'landtaxvaluedollarcnt', '50%', quantile_cont(CAST((CASE WHEN isnan(landtaxvaluedollarcnt) THEN NULL ELSE landtaxvaluedollarcnt END) AS DOUBLE), 0.5) FROM property_records
UNION ALL
SELECT 'describe', 'landtaxvaluedollarcnt', '75%', quantile_cont(CAST((CASE WHEN isnan(landtaxvaluedollarcnt) THEN NULL ELSE landtaxvaluedollarcnt END) AS DOUBLE), 0.75) FROM property_records
UNION ALL
SELECT 'describe', 'landtaxvaluedollarcnt', 'max', max(CAST((CASE WHEN isnan(landtaxvaluedollarcnt) THEN NULL ELSE landtaxvaluedollarcnt END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'taxamount', 'count', CAST(count(CAST((CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END) AS DOUBLE)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'describe', 'taxamount', 'mean', avg(CAST((CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'taxamount', 'std', stddev_samp(CAST((CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'taxamount', 'min', min(CAST((CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'taxamount', '25%', quantile_cont(CAST((CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END) AS DOUBLE), 0.25) FROM property_records
UNION ALL
SELECT 'describe', 'taxamount', '50%', quantile_cont(CAST((CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END) AS DOUBLE), 0.5) FROM property_records
UNION ALL
SELECT 'describe', 'taxamount', '75%', quantile_cont(CAST((CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END) AS DOUBLE), 0.75) FROM property_records
UNION ALL
SELECT 'describe', 'taxamount', 'max', max(CAST((CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'taxdelinquencyyear', 'count', CAST(count(CAST(taxdelinquencyyear AS DOUBLE)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'describe', 'taxdelinquencyyear', 'mean', avg(CAST(taxdelinquencyyear AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'taxdelinquencyyear', 'std', stddev_samp(CAST(taxdelinquencyyear AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'taxdelinquencyyear', 'min', min(CAST(taxdelinquencyyear AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'taxdelinquencyyear', '25%', quantile_cont(CAST(taxdelinquencyyear AS DOUBLE), 0.25) FROM property_records
UNION ALL
SELECT 'describe', 'taxdelinquencyyear', '50%', quantile_cont(CAST(taxdelinquencyyear AS DOUBLE), 0.5) FROM property_records
UNION ALL
SELECT 'describe', 'taxdelinquencyyear', '75%', quantile_cont(CAST(taxdelinquencyyear AS DOUBLE), 0.75) FROM property_records
UNION ALL
SELECT 'describe', 'taxdelinquencyyear', 'max', max(CAST(taxdelinquencyyear AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'censustractandblock', 'count', CAST(count(CAST((CASE WHEN isnan(censustractandblock) THEN NULL ELSE censustractandblock END) AS DOUBLE)) AS DOUBLE) FROM property_records
UNION ALL
SELECT 'describe', 'censustractandblock', 'mean', avg(CAST((CASE WHEN isnan(censustractandblock) THEN NULL ELSE censustractandblock END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'censustractandblock', 'std', stddev_samp(CAST((CASE WHEN isnan(censustractandblock) THEN NULL ELSE censustractandblock END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'censustractandblock', 'min', min(CAST((CASE WHEN isnan(censustractandblock) THEN NULL ELSE censustractandblock END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'describe', 'censustractandblock', '25%', quantile_cont(CAST((CASE WHEN isnan(censustractandblock) THEN NULL ELSE censustractandblock END) AS DOUBLE), 0.25) FROM property_records
UNION ALL
SELECT 'describe', 'censustractandblock', '50%', quantile_cont(CAST((CASE WHEN isnan(censustractandblock) THEN NULL ELSE censustractandblock END) AS DOUBLE), 0.5) FROM property_records
UNION ALL
SELECT 'describe', 'censustractandblock', '75%', quantile_cont(CAST((CASE WHEN isnan(censustractandblock) THEN NULL ELSE censustractandblock END) AS DOUBLE), 0.75) FROM property_records
UNION ALL
SELECT 'describe', 'censustractandblock', 'max', max(CAST((CASE WHEN isnan(censustractandblock) THEN NULL ELSE censustractandblock END) AS DOUBLE)) FROM property_records
UNION ALL
SELECT 'nulls_by_row', CAST(NULL AS VARCHAR), CAST(k AS VARCHAR), CAST(count(*) AS DOUBLE) FROM (SELECT CAST((id IS NULL) AS INTEGER) + CAST((parcelid IS NULL) AS INTEGER) + CAST((fips IS NULL) AS INTEGER) + CAST((regionidcounty IS NULL) AS INTEGER) + CAST((airconditioningtypeid IS NULL) AS INTEGER) + CAST((architecturalstyletypeid IS NULL) AS INTEGER) + CAST((basementsqft IS NULL OR isnan(basementsqft)) AS INTEGER) + CAST((bathroomcnt IS NULL OR isnan(bathroomcnt)) AS INTEGER) + CAST((bedroomcnt IS NULL OR isnan(bedroomcnt)) AS INTEGER) + CAST((buildingclasstypeid IS NULL) AS INTEGER) + CAST((buildingqualitytypeid IS NULL) AS INTEGER) + CAST((calculatedbathnbr IS NULL OR isnan(calculatedbathnbr)) AS INTEGER) + CAST((decktypeid IS NULL) AS INTEGER) + CAST((calculatedfinishedsquarefeet IS NULL OR isnan(calculatedfinishedsquarefeet)) AS INTEGER) + CAST((finishedsquarefeet12 IS NULL OR isnan(finishedsquarefeet12)) AS INTEGER) + CAST((finishedsquarefeet15 IS NULL OR isnan(finishedsquarefeet15)) AS INTEGER) + CAST((finishedsquarefeet50 IS NULL OR isnan(finishedsquarefeet50)) AS INTEGER) + CAST((fireplacecnt IS NULL OR isnan(fireplacecnt)) AS INTEGER) + CAST((fullbathcnt IS NULL OR isnan(fullbathcnt)) AS INTEGER) + CAST((garagecarcnt IS NULL OR isnan(garagecarcnt)) AS INTEGER) + CAST((garagetotalsqft IS NULL OR isnan(garagetotalsqft)) AS INTEGER) + CAST((hashottuborspa IS NULL) AS INTEGER) + CAST((heatingorsystemtypeid IS NULL) AS INTEGER) + CAST((latitude IS NULL OR isnan(latitude)) AS INTEGER) + CAST((longitude IS NULL OR isnan(longitude)) AS INTEGER) + CAST((lotsizesquarefeet IS NULL OR isnan(lotsizesquarefeet)) AS INTEGER) + CAST((poolcnt IS NULL OR isnan(poolcnt)) AS INTEGER) + CAST((poolsizesum IS NULL OR isnan(poolsizesum)) AS INTEGER) + CAST((propertycountylandusecode IS NULL) AS INTEGER) + CAST((propertylandusetypeid IS NULL) AS INTEGER) + CAST((propertyzoningdesc IS NULL) AS INTEGER) + CAST((rawcensustractandblock IS NULL OR isnan(rawcensustractandblock)) AS INTEGER) + CAST((regionidcity IS NULL) AS INTEGER) + CAST((regionidneighborhood IS NULL) AS INTEGER) + CAST((regionidzip IS NULL) AS INTEGER) + CAST((roomcnt IS NULL OR isnan(roomcnt)) AS INTEGER) + CAST((storytypeid IS NULL) AS INTEGER) + CAST((threequarterbathnbr IS NULL OR isnan(threequarterbathnbr)) AS INTEGER) + CAST((typeconstructiontypeid IS NULL) AS INTEGER) + CAST((unitcnt IS NULL OR isnan(unitcnt)) AS INTEGER) + CAST((yardbuildingsqft17 IS NULL OR isnan(yardbuildingsqft17)) AS INTEGER) + CAST((yearbuilt IS NULL) AS INTEGER) + CAST((numberofstories IS NULL OR isnan(numberofstories)) AS INTEGER) + CAST((fireplaceflag IS NULL) AS INTEGER) + CAST((structuretaxvaluedollarcnt IS NULL OR isnan(structuretaxvaluedollarcnt)) AS INTEGER) + CAST((taxvaluedollarcnt IS NULL OR isnan(taxvaluedollarcnt)) AS INTEGER) + CAST((assessmentyear IS NULL) AS INTEGER) + CAST((landtaxvaluedollarcnt IS NULL OR isnan(landtaxvaluedollarcnt)) AS INTEGER) + CAST((taxamount IS NULL OR isnan(taxamount)) AS INTEGER) + CAST((taxdelinquencyflag IS NULL) AS INTEGER) + CAST((taxdelinquencyyear IS NULL) AS INTEGER) + CAST((censustractandblock IS NULL OR isnan(censustractandblock)) AS INTEGER) AS k FROM property_records) GROUP BY k
UNION ALL
SELECT 'value_counts', 'hashottuborspa', hashottuborspa, CAST(count(*) AS DOUBLE) FROM property_records WHERE hashottuborspa IS NOT NULL GROUP BY hashottuborspa
UNION ALL
SELECT 'value_counts', 'propertycountylandusecode', propertycountylandusecode, CAST(count(*) AS DOUBLE) FROM property_records WHERE propertycountylandusecode IS NOT NULL GROUP BY propertycountylandusecode
UNION ALL
SELECT 'value_counts', 'propertyzoningdesc', propertyzoningdesc, CAST(count(*) AS DOUBLE) FROM property_records WHERE propertyzoningdesc IS NOT NULL GROUP BY propertyzoningdesc
UNION ALL
SELECT 'value_counts', 'fireplaceflag', fireplaceflag, CAST(count(*) AS DOUBLE) FROM property_records WHERE fireplaceflag IS NOT NULL GROUP BY fireplaceflag
UNION ALL
SELECT 'value_counts', 'taxdelinquencyflag', taxdelinquencyflag, CAST(count(*) AS DOUBLE) FROM property_records WHERE taxdelinquencyflag IS NOT NULL GROUP BY taxdelinquencyflag
UNION ALL
SELECT 'bins', 'parcelid', CAST(g.i AS VARCHAR), CAST(coalesce(n.c, 0) AS DOUBLE)
FROM (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST(parcelid AS DOUBLE)) AS lo0, max(CAST(parcelid AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e
CROSS JOIN range(1, 11) g(i)
LEFT JOIN (SELECT 1 + CASE WHEN CAST(parcelid AS DOUBLE) > a + 1 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(parcelid AS DOUBLE) > a + 2 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(parcelid AS DOUBLE) > a + 3 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(parcelid AS DOUBLE) > a + 4 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(parcelid AS DOUBLE) > a + 5 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(parcelid AS DOUBLE) > a + 6 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(parcelid AS DOUBLE) > a + 7 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(parcelid AS DOUBLE) > a + 8 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(parcelid AS DOUBLE) > a + 9 * ((b - a) / 10) THEN 1 ELSE 0 END AS bin, count(*) AS c FROM property_records, (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST(parcelid AS DOUBLE)) AS lo0, max(CAST(parcelid AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e2 WHERE CAST(parcelid AS DOUBLE) IS NOT NULL GROUP BY 1) n ON n.bin = g.i
UNION ALL
SELECT 'bins', 'fips', CAST(g.i AS VARCHAR), CAST(coalesce(n.c, 0) AS DOUBLE)
FROM (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST(fips AS DOUBLE)) AS lo0, max(CAST(fips AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e
CROSS JOIN range(1, 11) g(i)
LEFT JOIN (SELECT 1 + CASE WHEN CAST(fips AS DOUBLE) > a + 1 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(fips AS DOUBLE) > a + 2 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(fips AS DOUBLE) > a + 3 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(fips AS DOUBLE) > a + 4 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(fips AS DOUBLE) > a + 5 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(fips AS DOUBLE) > a + 6 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(fips AS DOUBLE) > a + 7 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(fips AS DOUBLE) > a + 8 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(fips AS DOUBLE) > a + 9 * ((b - a) / 10) THEN 1 ELSE 0 END AS bin, count(*) AS c FROM property_records, (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST(fips AS DOUBLE)) AS lo0, max(CAST(fips AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e2 WHERE CAST(fips AS DOUBLE) IS NOT NULL GROUP BY 1) n ON n.bin = g.i
UNION ALL
SELECT 'bins', 'regionidcounty', CAST(g.i AS VARCHAR), CAST(coalesce(n.c, 0) AS DOUBLE)
FROM (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST(regionidcounty AS DOUBLE)) AS lo0, max(CAST(regionidcounty AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e
CROSS JOIN range(1, 11) g(i)
LEFT JOIN (SELECT 1 + CASE WHEN CAST(regionidcounty AS DOUBLE) > a + 1 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(regionidcounty AS DOUBLE) > a + 2 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(regionidcounty AS DOUBLE) > a + 3 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(regionidcounty AS DOUBLE) > a + 4 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(regionidcounty AS DOUBLE) > a + 5 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(regionidcounty AS DOUBLE) > a + 6 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(regionidcounty AS DOUBLE) > a + 7 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(regionidcounty AS DOUBLE) > a + 8 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(regionidcounty AS DOUBLE) > a + 9 * ((b - a) / 10) THEN 1 ELSE 0 END AS bin, count(*) AS c FROM property_records, (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST(regionidcounty AS DOUBLE)) AS lo0, max(CAST(regionidcounty AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e2 WHERE CAST(regionidcounty AS DOUBLE) IS NOT NULL GROUP BY 1) n ON n.bin = g.i
UNION ALL
SELECT 'bins', 'airconditioningtypeid', CAST(g.i AS VARCHAR), CAST(coalesce(n.c, 0) AS DOUBLE)
FROM (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST(airconditioningtypeid AS DOUBLE)) AS lo0, max(CAST(airconditioningtypeid AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e
CROSS JOIN range(1, 11) g(i)
LEFT JOIN (SELECT 1 + CASE WHEN CAST(airconditioningtypeid AS DOUBLE) > a + 1 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(airconditioningtypeid AS DOUBLE) > a + 2 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(airconditioningtypeid AS DOUBLE) > a + 3 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(airconditioningtypeid AS DOUBLE) > a + 4 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(airconditioningtypeid AS DOUBLE) > a + 5 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(airconditioningtypeid AS DOUBLE) > a + 6 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(airconditioningtypeid AS DOUBLE) > a + 7 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(airconditioningtypeid AS DOUBLE) > a + 8 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(airconditioningtypeid AS DOUBLE) > a + 9 * ((b - a) / 10) THEN 1 ELSE 0 END AS bin, count(*) AS c FROM property_records, (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST(airconditioningtypeid AS DOUBLE)) AS lo0, max(CAST(airconditioningtypeid AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e2 WHERE CAST(airconditioningtypeid AS DOUBLE) IS NOT NULL GROUP BY 1) n ON n.bin = g.i
UNION ALL
SELECT 'bins', 'architecturalstyletypeid', CAST(g.i AS VARCHAR), CAST(coalesce(n.c, 0) AS DOUBLE)
FROM (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST(architecturalstyletypeid AS DOUBLE)) AS lo0, max(CAST(architecturalstyletypeid AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e
CROSS JOIN range(1, 11) g(i)
LEFT JOIN (SELECT 1 + CASE WHEN CAST(architecturalstyletypeid AS DOUBLE) > a + 1 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(architecturalstyletypeid AS DOUBLE) > a + 2 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(architecturalstyletypeid AS DOUBLE) > a + 3 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(architecturalstyletypeid AS DOUBLE) > a + 4 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(architecturalstyletypeid AS DOUBLE) > a + 5 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(architecturalstyletypeid AS DOUBLE) > a + 6 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(architecturalstyletypeid AS DOUBLE) > a + 7 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(architecturalstyletypeid AS DOUBLE) > a + 8 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(architecturalstyletypeid AS DOUBLE) > a + 9 * ((b - a) / 10) THEN 1 ELSE 0 END AS bin, count(*) AS c FROM property_records, (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST(architecturalstyletypeid AS DOUBLE)) AS lo0, max(CAST(architecturalstyletypeid AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e2 WHERE CAST(architecturalstyletypeid AS DOUBLE) IS NOT NULL GROUP BY 1) n ON n.bin = g.i
UNION ALL
SELECT 'bins', 'basementsqft', CAST(g.i AS VARCHAR), CAST(coalesce(n.c, 0) AS DOUBLE)
FROM (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST((CASE WHEN isnan(basementsqft) THEN NULL ELSE basementsqft END) AS DOUBLE)) AS lo0, max(CAST((CASE WHEN isnan(basementsqft) THEN NULL ELSE basementsqft END) AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e
CROSS JOIN range(1, 11) g(i)
LEFT JOIN (SELECT 1 + CASE WHEN CAST((CASE WHEN isnan(basementsqft) THEN NULL ELSE basementsqft END) AS DOUBLE) > a + 1 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(basementsqft) THEN NULL ELSE basementsqft END) AS DOUBLE) > a + 2 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(basementsqft) THEN NULL ELSE basementsqft END) AS DOUBLE) > a + 3 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(basementsqft) THEN NULL ELSE basementsqft END) AS DOUBLE) > a + 4 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(basementsqft) THEN NULL ELSE basementsqft END) AS DOUBLE) > a + 5 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(basementsqft) THEN NULL ELSE basementsqft END) AS DOUBLE) > a + 6 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(basementsqft) THEN NULL ELSE basementsqft END) AS DOUBLE) > a + 7 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(basementsqft) THEN NULL ELSE basementsqft END) AS DOUBLE) > a + 8 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(basementsqft) THEN NULL ELSE basementsqft END) AS DOUBLE) > a + 9 * ((b - a) / 10) THEN 1 ELSE 0 END AS bin, count(*) AS c FROM property_records, (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST((CASE WHEN isnan(basementsqft) THEN NULL ELSE basementsqft END) AS DOUBLE)) AS lo0, max(CAST((CASE WHEN isnan(basementsqft) THEN NULL ELSE basementsqft END) AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e2 WHERE CAST((CASE WHEN isnan(basementsqft) THEN NULL ELSE basementsqft END) AS DOUBLE) IS NOT NULL GROUP BY 1) n ON n.bin = g.i
UNION ALL
SELECT 'bins', 'bathroomcnt', CAST(g.i AS VARCHAR), CAST(coalesce(n.c, 0) AS DOUBLE)
FROM (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST((CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END) AS DOUBLE)) AS lo0, max(CAST((CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END) AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e
CROSS JOIN range(1, 11) g(i)
LEFT JOIN (SELECT 1 + CASE WHEN CAST((CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END) AS DOUBLE) > a + 1 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END) AS DOUBLE) > a + 2 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END) AS DOUBLE) > a + 3 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END) AS DOUBLE) > a + 4 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END) AS DOUBLE) > a + 5 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END) AS DOUBLE) > a + 6 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END) AS DOUBLE) > a + 7 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END) AS DOUBLE) > a + 8 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END) AS DOUBLE) > a + 9 * ((b - a) / 10) THEN 1 ELSE 0 END AS bin, count(*) AS c FROM property_records, (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST((CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END) AS DOUBLE)) AS lo0, max(CAST((CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END) AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e2 WHERE CAST((CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END) AS DOUBLE) IS NOT NULL GROUP BY 1) n ON n.bin = g.i
UNION ALL
SELECT 'bins', 'bedroomcnt', CAST(g.i AS VARCHAR), CAST(coalesce(n.c, 0) AS DOUBLE)
FROM (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST((CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END) AS DOUBLE)) AS lo0, max(CAST((CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END) AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e
CROSS JOIN range(1, 11) g(i)
LEFT JOIN (SELECT 1 + CASE WHEN CAST((CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END) AS DOUBLE) > a + 1 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END) AS DOUBLE) > a + 2 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END) AS DOUBLE) > a + 3 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END) AS DOUBLE) > a + 4 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END) AS DOUBLE) > a + 5 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END) AS DOUBLE) > a + 6 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END) AS DOUBLE) > a + 7 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END) AS DOUBLE) > a + 8 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END) AS DOUBLE) > a + 9 * ((b - a) / 10) THEN 1 ELSE 0 END AS bin, count(*) AS c FROM property_records, (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST((CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END) AS DOUBLE)) AS lo0, max(CAST((CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END) AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e2 WHERE CAST((CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END) AS DOUBLE) IS NOT NULL GROUP BY 1) n ON n.bin = g.i
UNION ALL
SELECT 'bins', 'buildingclasstypeid', CAST(g.i AS VARCHAR), CAST(coalesce(n.c, 0) AS DOUBLE)
FROM (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST(buildingclasstypeid AS DOUBLE)) AS lo0, max(CAST(buildingclasstypeid AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e
CROSS JOIN range(1, 11) g(i)
LEFT JOIN (SELECT 1 + CASE WHEN CAST(buildingclasstypeid AS DOUBLE) > a + 1 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(buildingclasstypeid AS DOUBLE) > a + 2 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(buildingclasstypeid AS DOUBLE) > a + 3 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(buildingclasstypeid AS DOUBLE) > a + 4 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(buildingclasstypeid AS DOUBLE) > a + 5 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(buildingclasstypeid AS DOUBLE) > a + 6 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(buildingclasstypeid AS DOUBLE) > a + 7 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(buildingclasstypeid AS DOUBLE) > a + 8 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(buildingclasstypeid AS DOUBLE) > a + 9 * ((b - a) / 10) THEN 1 ELSE 0 END AS bin, count(*) AS c FROM property_records, (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST(buildingclasstypeid AS DOUBLE)) AS lo0, max(CAST(buildingclasstypeid AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e2 WHERE CAST(buildingclasstypeid AS DOUBLE) IS NOT NULL GROUP BY 1) n ON n.bin = g.i
UNION ALL
SELECT 'bins', 'buildingqualitytypeid', CAST(g.i AS VARCHAR), CAST(coalesce(n.c, 0) AS DOUBLE)
FROM (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST(buildingqualitytypeid AS DOUBLE)) AS lo0, max(CAST(buildingqualitytypeid AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e
CROSS JOIN range(1, 11) g(i)
LEFT JOIN (SELECT 1 + CASE WHEN CAST(buildingqualitytypeid AS DOUBLE) > a + 1 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(buildingqualitytypeid AS DOUBLE) > a + 2 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(buildingqualitytypeid AS DOUBLE) > a + 3 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(buildingqualitytypeid AS DOUBLE) > a + 4 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(buildingqualitytypeid AS DOUBLE) > a + 5 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(buildingqualitytypeid AS DOUBLE) > a + 6 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(buildingqualitytypeid AS DOUBLE) > a + 7 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(buildingqualitytypeid AS DOUBLE) > a + 8 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(buildingqualitytypeid AS DOUBLE) > a + 9 * ((b - a) / 10) THEN 1 ELSE 0 END AS bin, count(*) AS c FROM property_records, (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST(buildingqualitytypeid AS DOUBLE)) AS lo0, max(CAST(buildingqualitytypeid AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e2 WHERE CAST(buildingqualitytypeid AS DOUBLE) IS NOT NULL GROUP BY 1) n ON n.bin = g.i
UNION ALL
SELECT 'bins', 'calculatedbathnbr', CAST(g.i AS VARCHAR), CAST(coalesce(n.c, 0) AS DOUBLE)
FROM (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST((CASE WHEN isnan(calculatedbathnbr) THEN NULL ELSE calculatedbathnbr END) AS DOUBLE)) AS lo0, max(CAST((CASE WHEN isnan(calculatedbathnbr) THEN NULL ELSE calculatedbathnbr END) AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e
CROSS JOIN range(1, 11) g(i)
LEFT JOIN (SELECT 1 + CASE WHEN CAST((CASE WHEN isnan(calculatedbathnbr) THEN NULL ELSE calculatedbathnbr END) AS DOUBLE) > a + 1 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(calculatedbathnbr) THEN NULL ELSE calculatedbathnbr END) AS DOUBLE) > a + 2 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(calculatedbathnbr) THEN NULL ELSE calculatedbathnbr END) AS DOUBLE) > a + 3 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(calculatedbathnbr) THEN NULL ELSE calculatedbathnbr END) AS DOUBLE) > a + 4 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(calculatedbathnbr) THEN NULL ELSE calculatedbathnbr END) AS DOUBLE) > a + 5 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(calculatedbathnbr) THEN NULL ELSE calculatedbathnbr END) AS DOUBLE) > a + 6 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(calculatedbathnbr) THEN NULL ELSE calculatedbathnbr END) AS DOUBLE) > a + 7 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(calculatedbathnbr) THEN NULL ELSE calculatedbathnbr END) AS DOUBLE) > a + 8 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(calculatedbathnbr) THEN NULL ELSE calculatedbathnbr END) AS DOUBLE) > a + 9 * ((b - a) / 10) THEN 1 ELSE 0 END AS bin, count(*) AS c FROM property_records, (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST((CASE WHEN isnan(calculatedbathnbr) THEN NULL ELSE calculatedbathnbr END) AS DOUBLE)) AS lo0, max(CAST((CASE WHEN isnan(calculatedbathnbr) THEN NULL ELSE calculatedbathnbr END) AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e2 WHERE CAST((CASE WHEN isnan(calculatedbathnbr) THEN NULL ELSE calculatedbathnbr END) AS DOUBLE) IS NOT NULL GROUP BY 1) n ON n.bin = g.i
UNION ALL
SELECT 'bins', 'decktypeid', CAST(g.i AS VARCHAR), CAST(coalesce(n.c, 0) AS DOUBLE)
FROM (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST(decktypeid AS DOUBLE)) AS lo0, max(CAST(decktypeid AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e
CROSS JOIN range(1, 11) g(i)
LEFT JOIN (SELECT 1 + CASE WHEN CAST(decktypeid AS DOUBLE) > a + 1 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(decktypeid AS DOUBLE) > a + 2 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(decktypeid AS DOUBLE) > a + 3 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(decktypeid AS DOUBLE) > a + 4 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(decktypeid AS DOUBLE) > a + 5 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(decktypeid AS DOUBLE) > a + 6 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(decktypeid AS DOUBLE) > a + 7 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(decktypeid AS DOUBLE) > a + 8 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(decktypeid AS DOUBLE) > a + 9 * ((b - a) / 10) THEN 1 ELSE 0 END AS bin, count(*) AS c FROM property_records, (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST(decktypeid AS DOUBLE)) AS lo0, max(CAST(decktypeid AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e2 WHERE CAST(decktypeid AS DOUBLE) IS NOT NULL GROUP BY 1) n ON n.bin = g.i
UNION ALL
SELECT 'bins', 'calculatedfinishedsquarefeet', CAST(g.i AS VARCHAR), CAST(coalesce(n.c, 0) AS DOUBLE)
FROM (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END) AS DOUBLE)) AS lo0, max(CAST((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END) AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e
CROSS JOIN range(1, 11) g(i)
LEFT JOIN (SELECT 1 + CASE WHEN CAST((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END) AS DOUBLE) > a + 1 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END) AS DOUBLE) > a + 2 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END) AS DOUBLE) > a + 3 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END) AS DOUBLE) > a + 4 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END) AS DOUBLE) > a + 5 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END) AS DOUBLE) > a + 6 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END) AS DOUBLE) > a + 7 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END) AS DOUBLE) > a + 8 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END) AS DOUBLE) > a + 9 * ((b - a) / 10) THEN 1 ELSE 0 END AS bin, count(*) AS c FROM property_records, (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END) AS DOUBLE)) AS lo0, max(CAST((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END) AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e2 WHERE CAST((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END) AS DOUBLE) IS NOT NULL GROUP BY 1) n ON n.bin = g.i
UNION ALL
SELECT 'bins', 'finishedsquarefeet12', CAST(g.i AS VARCHAR), CAST(coalesce(n.c, 0) AS DOUBLE)
FROM (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST((CASE WHEN isnan(finishedsquarefeet12) THEN NULL ELSE finishedsquarefeet12 END) AS DOUBLE)) AS lo0, max(CAST((CASE WHEN isnan(finishedsquarefeet12) THEN NULL ELSE finishedsquarefeet12 END) AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e
CROSS JOIN range(1, 11) g(i)
LEFT JOIN (SELECT 1 + CASE WHEN CAST((CASE WHEN isnan(finishedsquarefeet12) THEN NULL ELSE finishedsquarefeet12 END) AS DOUBLE) > a + 1 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(finishedsquarefeet12) THEN NULL ELSE finishedsquarefeet12 END) AS DOUBLE) > a + 2 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(finishedsquarefeet12) THEN NULL ELSE finishedsquarefeet12 END) AS DOUBLE) > a + 3 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(finishedsquarefeet12) THEN NULL ELSE finishedsquarefeet12 END) AS DOUBLE) > a + 4 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(finishedsquarefeet12) THEN NULL ELSE finishedsquarefeet12 END) AS DOUBLE) > a + 5 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(finishedsquarefeet12) THEN NULL ELSE finishedsquarefeet12 END) AS DOUBLE) > a + 6 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(finishedsquarefeet12) THEN NULL ELSE finishedsquarefeet12 END) AS DOUBLE) > a + 7 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(finishedsquarefeet12) THEN NULL ELSE finishedsquarefeet12 END) AS DOUBLE) > a + 8 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(finishedsquarefeet12) THEN NULL ELSE finishedsquarefeet12 END) AS DOUBLE) > a + 9 * ((b - a) / 10) THEN 1 ELSE 0 END AS bin, count(*) AS c FROM property_records, (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST((CASE WHEN isnan(finishedsquarefeet12) THEN NULL ELSE finishedsquarefeet12 END) AS DOUBLE)) AS lo0, max(CAST((CASE WHEN isnan(finishedsquarefeet12) THEN NULL ELSE finishedsquarefeet12 END) AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e2 WHERE CAST((CASE WHEN isnan(finishedsquarefeet12) THEN NULL ELSE finishedsquarefeet12 END) AS DOUBLE) IS NOT NULL GROUP BY 1) n ON n.bin = g.i
UNION ALL
SELECT 'bins', 'finishedsquarefeet15', CAST(g.i AS VARCHAR), CAST(coalesce(n.c, 0) AS DOUBLE)
FROM (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST((CASE WHEN isnan(finishedsquarefeet15) THEN NULL ELSE finishedsquarefeet15 END) AS DOUBLE)) AS lo0, max(CAST((CASE WHEN isnan(finishedsquarefeet15) THEN NULL ELSE finishedsquarefeet15 END) AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e
CROSS JOIN range(1, 11) g(i)
LEFT JOIN (SELECT 1 + CASE WHEN CAST((CASE WHEN isnan(finishedsquarefeet15) THEN NULL ELSE finishedsquarefeet15 END) AS DOUBLE) > a + 1 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(finishedsquarefeet15) THEN NULL ELSE finishedsquarefeet15 END) AS DOUBLE) > a + 2 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(finishedsquarefeet15) THEN NULL ELSE finishedsquarefeet15 END) AS DOUBLE) > a + 3 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(finishedsquarefeet15) THEN NULL ELSE finishedsquarefeet15 END) AS DOUBLE) > a + 4 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(finishedsquarefeet15) THEN NULL ELSE finishedsquarefeet15 END) AS DOUBLE) > a + 5 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(finishedsquarefeet15) THEN NULL ELSE finishedsquarefeet15 END) AS DOUBLE) > a + 6 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(finishedsquarefeet15) THEN NULL ELSE finishedsquarefeet15 END) AS DOUBLE) > a + 7 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(finishedsquarefeet15) THEN NULL ELSE finishedsquarefeet15 END) AS DOUBLE) > a + 8 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(finishedsquarefeet15) THEN NULL ELSE finishedsquarefeet15 END) AS DOUBLE) > a + 9 * ((b - a) / 10) THEN 1 ELSE 0 END AS bin, count(*) AS c FROM property_records, (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST((CASE WHEN isnan(finishedsquarefeet15) THEN NULL ELSE finishedsquarefeet15 END) AS DOUBLE)) AS lo0, max(CAST((CASE WHEN isnan(finishedsquarefeet15) THEN NULL ELSE finishedsquarefeet15 END) AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e2 WHERE CAST((CASE WHEN isnan(finishedsquarefeet15) THEN NULL ELSE finishedsquarefeet15 END) AS DOUBLE) IS NOT NULL GROUP BY 1) n ON n.bin = g.i
UNION ALL
SELECT 'bins', 'finishedsquarefeet50', CAST(g.i AS VARCHAR), CAST(coalesce(n.c, 0) AS DOUBLE)
FROM (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST((CASE WHEN isnan(finishedsquarefeet50) THEN NULL ELSE finishedsquarefeet50 END) AS DOUBLE)) AS lo0, max(CAST((CASE WHEN isnan(finishedsquarefeet50) THEN NULL ELSE finishedsquarefeet50 END) AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e
CROSS JOIN range(1, 11) g(i)
LEFT JOIN (SELECT 1 + CASE WHEN CAST((CASE WHEN isnan(finishedsquarefeet50) THEN NULL ELSE finishedsquarefeet50 END) AS DOUBLE) > a + 1 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(finishedsquarefeet50) THEN NULL ELSE finishedsquarefeet50 END) AS DOUBLE) > a + 2 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(finishedsquarefeet50) THEN NULL ELSE finishedsquarefeet50 END) AS DOUBLE) > a + 3 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(finishedsquarefeet50) THEN NULL ELSE finishedsquarefeet50 END) AS DOUBLE) > a + 4 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(finishedsquarefeet50) THEN NULL ELSE finishedsquarefeet50 END) AS DOUBLE) > a + 5 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(finishedsquarefeet50) THEN NULL ELSE finishedsquarefeet50 END) AS DOUBLE) > a + 6 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(finishedsquarefeet50) THEN NULL ELSE finishedsquarefeet50 END) AS DOUBLE) > a + 7 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(finishedsquarefeet50) THEN NULL ELSE finishedsquarefeet50 END) AS DOUBLE) > a + 8 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(finishedsquarefeet50) THEN NULL ELSE finishedsquarefeet50 END) AS DOUBLE) > a + 9 * ((b - a) / 10) THEN 1 ELSE 0 END AS bin, count(*) AS c FROM property_records, (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST((CASE WHEN isnan(finishedsquarefeet50) THEN NULL ELSE finishedsquarefeet50 END) AS DOUBLE)) AS lo0, max(CAST((CASE WHEN isnan(finishedsquarefeet50) THEN NULL ELSE finishedsquarefeet50 END) AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e2 WHERE CAST((CASE WHEN isnan(finishedsquarefeet50) THEN NULL ELSE finishedsquarefeet50 END) AS DOUBLE) IS NOT NULL GROUP BY 1) n ON n.bin = g.i
UNION ALL
SELECT 'bins', 'fireplacecnt', CAST(g.i AS VARCHAR), CAST(coalesce(n.c, 0) AS DOUBLE)
FROM (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST((CASE WHEN isnan(fireplacecnt) THEN NULL ELSE fireplacecnt END) AS DOUBLE)) AS lo0, max(CAST((CASE WHEN isnan(fireplacecnt) THEN NULL ELSE fireplacecnt END) AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e
CROSS JOIN range(1, 11) g(i)
LEFT JOIN (SELECT 1 + CASE WHEN CAST((CASE WHEN isnan(fireplacecnt) THEN NULL ELSE fireplacecnt END) AS DOUBLE) > a + 1 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(fireplacecnt) THEN NULL ELSE fireplacecnt END) AS DOUBLE) > a + 2 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(fireplacecnt) THEN NULL ELSE fireplacecnt END) AS DOUBLE) > a + 3 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(fireplacecnt) THEN NULL ELSE fireplacecnt END) AS DOUBLE) > a + 4 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(fireplacecnt) THEN NULL ELSE fireplacecnt END) AS DOUBLE) > a + 5 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(fireplacecnt) THEN NULL ELSE fireplacecnt END) AS DOUBLE) > a + 6 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(fireplacecnt) THEN NULL ELSE fireplacecnt END) AS DOUBLE) > a + 7 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(fireplacecnt) THEN NULL ELSE fireplacecnt END) AS DOUBLE) > a + 8 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(fireplacecnt) THEN NULL ELSE fireplacecnt END) AS DOUBLE) > a + 9 * ((b - a) / 10) THEN 1 ELSE 0 END AS bin, count(*) AS c FROM property_records, (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST((CASE WHEN isnan(fireplacecnt) THEN NULL ELSE fireplacecnt END) AS DOUBLE)) AS lo0, max(CAST((CASE WHEN isnan(fireplacecnt) THEN NULL ELSE fireplacecnt END) AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e2 WHERE CAST((CASE WHEN isnan(fireplacecnt) THEN NULL ELSE fireplacecnt END) AS DOUBLE) IS NOT NULL GROUP BY 1) n ON n.bin = g.i
UNION ALL
SELECT 'bins', 'fullbathcnt', CAST(g.i AS VARCHAR), CAST(coalesce(n.c, 0) AS DOUBLE)
FROM (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST((CASE WHEN isnan(fullbathcnt) THEN NULL ELSE fullbathcnt END) AS DOUBLE)) AS lo0, max(CAST((CASE WHEN isnan(fullbathcnt) THEN NULL ELSE fullbathcnt END) AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e
CROSS JOIN range(1, 11) g(i)
LEFT JOIN (SELECT 1 + CASE WHEN CAST((CASE WHEN isnan(fullbathcnt) THEN NULL ELSE fullbathcnt END) AS DOUBLE) > a + 1 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(fullbathcnt) THEN NULL ELSE fullbathcnt END) AS DOUBLE) > a + 2 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(fullbathcnt) THEN NULL ELSE fullbathcnt END) AS DOUBLE) > a + 3 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(fullbathcnt) THEN NULL ELSE fullbathcnt END) AS DOUBLE) > a + 4 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(fullbathcnt) THEN NULL ELSE fullbathcnt END) AS DOUBLE) > a + 5 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(fullbathcnt) THEN NULL ELSE fullbathcnt END) AS DOUBLE) > a + 6 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(fullbathcnt) THEN NULL ELSE fullbathcnt END) AS DOUBLE) > a + 7 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(fullbathcnt) THEN NULL ELSE fullbathcnt END) AS DOUBLE) > a + 8 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(fullbathcnt) THEN NULL ELSE fullbathcnt END) AS DOUBLE) > a + 9 * ((b - a) / 10) THEN 1 ELSE 0 END AS bin, count(*) AS c FROM property_records, (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST((CASE WHEN isnan(fullbathcnt) THEN NULL ELSE fullbathcnt END) AS DOUBLE)) AS lo0, max(CAST((CASE WHEN isnan(fullbathcnt) THEN NULL ELSE fullbathcnt END) AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e2 WHERE CAST((CASE WHEN isnan(fullbathcnt) THEN NULL ELSE fullbathcnt END) AS DOUBLE) IS NOT NULL GROUP BY 1) n ON n.bin = g.i
UNION ALL
SELECT 'bins', 'garagecarcnt', CAST(g.i AS VARCHAR), CAST(coalesce(n.c, 0) AS DOUBLE)
FROM (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST((CASE WHEN isnan(garagecarcnt) THEN NULL ELSE garagecarcnt END) AS DOUBLE)) AS lo0, max(CAST((CASE WHEN isnan(garagecarcnt) THEN NULL ELSE garagecarcnt END) AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e
CROSS JOIN range(1, 11) g(i)
LEFT JOIN (SELECT 1 + CASE WHEN CAST((CASE WHEN isnan(garagecarcnt) THEN NULL ELSE garagecarcnt END) AS DOUBLE) > a + 1 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(garagecarcnt) THEN NULL ELSE garagecarcnt END) AS DOUBLE) > a + 2 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(garagecarcnt) THEN NULL ELSE garagecarcnt END) AS DOUBLE) > a + 3 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(garagecarcnt) THEN NULL ELSE garagecarcnt END) AS DOUBLE) > a + 4 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(garagecarcnt) THEN NULL ELSE garagecarcnt END) AS DOUBLE) > a + 5 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(garagecarcnt) THEN NULL ELSE garagecarcnt END) AS DOUBLE) > a + 6 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(garagecarcnt) THEN NULL ELSE garagecarcnt END) AS DOUBLE) > a + 7 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(garagecarcnt) THEN NULL ELSE garagecarcnt END) AS DOUBLE) > a + 8 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(garagecarcnt) THEN NULL ELSE garagecarcnt END) AS DOUBLE) > a + 9 * ((b - a) / 10) THEN 1 ELSE 0 END AS bin, count(*) AS c FROM property_records, (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST((CASE WHEN isnan(garagecarcnt) THEN NULL ELSE garagecarcnt END) AS DOUBLE)) AS lo0, max(CAST((CASE WHEN isnan(garagecarcnt) THEN NULL ELSE garagecarcnt END) AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e2 WHERE CAST((CASE WHEN isnan(garagecarcnt) THEN NULL ELSE garagecarcnt END) AS DOUBLE) IS NOT NULL GROUP BY 1) n ON n.bin = g.i
UNION ALL
SELECT 'bins', 'garagetotalsqft', CAST(g.i AS VARCHAR), CAST(coalesce(n.c, 0) AS DOUBLE)
FROM (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST((CASE WHEN isnan(garagetotalsqft) THEN NULL ELSE garagetotalsqft END) AS DOUBLE)) AS lo0, max(CAST((CASE WHEN isnan(garagetotalsqft) THEN NULL ELSE garagetotalsqft END) AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e
CROSS JOIN range(1, 11) g(i)
LEFT JOIN (SELECT 1 + CASE WHEN CAST((CASE WHEN isnan(garagetotalsqft) THEN NULL ELSE garagetotalsqft END) AS DOUBLE) > a + 1 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(garagetotalsqft) THEN NULL ELSE garagetotalsqft END) AS DOUBLE) > a + 2 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(garagetotalsqft) THEN NULL ELSE garagetotalsqft END) AS DOUBLE) > a + 3 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(garagetotalsqft) THEN NULL ELSE garagetotalsqft END) AS DOUBLE) > a + 4 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(garagetotalsqft) THEN NULL ELSE garagetotalsqft END) AS DOUBLE) > a + 5 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(garagetotalsqft) THEN NULL ELSE garagetotalsqft END) AS DOUBLE) > a + 6 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(garagetotalsqft) THEN NULL ELSE garagetotalsqft END) AS DOUBLE) > a + 7 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(garagetotalsqft) THEN NULL ELSE garagetotalsqft END) AS DOUBLE) > a + 8 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(garagetotalsqft) THEN NULL ELSE garagetotalsqft END) AS DOUBLE) > a + 9 * ((b - a) / 10) THEN 1 ELSE 0 END AS bin, count(*) AS c FROM property_records, (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST((CASE WHEN isnan(garagetotalsqft) THEN NULL ELSE garagetotalsqft END) AS DOUBLE)) AS lo0, max(CAST((CASE WHEN isnan(garagetotalsqft) THEN NULL ELSE garagetotalsqft END) AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e2 WHERE CAST((CASE WHEN isnan(garagetotalsqft) THEN NULL ELSE garagetotalsqft END) AS DOUBLE) IS NOT NULL GROUP BY 1) n ON n.bin = g.i
UNION ALL
SELECT 'bins', 'heatingorsystemtypeid', CAST(g.i AS VARCHAR), CAST(coalesce(n.c, 0) AS DOUBLE)
FROM (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST(heatingorsystemtypeid AS DOUBLE)) AS lo0, max(CAST(heatingorsystemtypeid AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e
CROSS JOIN range(1, 11) g(i)
LEFT JOIN (SELECT 1 + CASE WHEN CAST(heatingorsystemtypeid AS DOUBLE) > a + 1 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(heatingorsystemtypeid AS DOUBLE) > a + 2 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(heatingorsystemtypeid AS DOUBLE) > a + 3 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(heatingorsystemtypeid AS DOUBLE) > a + 4 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(heatingorsystemtypeid AS DOUBLE) > a + 5 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(heatingorsystemtypeid AS DOUBLE) > a + 6 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(heatingorsystemtypeid AS DOUBLE) > a + 7 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(heatingorsystemtypeid AS DOUBLE) > a + 8 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(heatingorsystemtypeid AS DOUBLE) > a + 9 * ((b - a) / 10) THEN 1 ELSE 0 END AS bin, count(*) AS c FROM property_records, (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST(heatingorsystemtypeid AS DOUBLE)) AS lo0, max(CAST(heatingorsystemtypeid AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e2 WHERE CAST(heatingorsystemtypeid AS DOUBLE) IS NOT NULL GROUP BY 1) n ON n.bin = g.i
UNION ALL
SELECT 'bins', 'latitude', CAST(g.i AS VARCHAR), CAST(coalesce(n.c, 0) AS DOUBLE)
FROM (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST((CASE WHEN isnan(latitude) THEN NULL ELSE latitude END) AS DOUBLE)) AS lo0, max(CAST((CASE WHEN isnan(latitude) THEN NULL ELSE latitude END) AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e
CROSS JOIN range(1, 11) g(i)
LEFT JOIN (SELECT 1 + CASE WHEN CAST((CASE WHEN isnan(latitude) THEN NULL ELSE latitude END) AS DOUBLE) > a + 1 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(latitude) THEN NULL ELSE latitude END) AS DOUBLE) > a + 2 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(latitude) THEN NULL ELSE latitude END) AS DOUBLE) > a + 3 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(latitude) THEN NULL ELSE latitude END) AS DOUBLE) > a + 4 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(latitude) THEN NULL ELSE latitude END) AS DOUBLE) > a + 5 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(latitude) THEN NULL ELSE latitude END) AS DOUBLE) > a + 6 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(latitude) THEN NULL ELSE latitude END) AS DOUBLE) > a + 7 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(latitude) THEN NULL ELSE latitude END) AS DOUBLE) > a + 8 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(latitude) THEN NULL ELSE latitude END) AS DOUBLE) > a + 9 * ((b - a) / 10) THEN 1 ELSE 0 END AS bin, count(*) AS c FROM property_records, (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST((CASE WHEN isnan(latitude) THEN NULL ELSE latitude END) AS DOUBLE)) AS lo0, max(CAST((CASE WHEN isnan(latitude) THEN NULL ELSE latitude END) AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e2 WHERE CAST((CASE WHEN isnan(latitude) THEN NULL ELSE latitude END) AS DOUBLE) IS NOT NULL GROUP BY 1) n ON n.bin = g.i
UNION ALL
SELECT 'bins', 'longitude', CAST(g.i AS VARCHAR), CAST(coalesce(n.c, 0) AS DOUBLE)
FROM (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST((CASE WHEN isnan(longitude) THEN NULL ELSE longitude END) AS DOUBLE)) AS lo0, max(CAST((CASE WHEN isnan(longitude) THEN NULL ELSE longitude END) AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e
CROSS JOIN range(1, 11) g(i)
LEFT JOIN (SELECT 1 + CASE WHEN CAST((CASE WHEN isnan(longitude) THEN NULL ELSE longitude END) AS DOUBLE) > a + 1 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(longitude) THEN NULL ELSE longitude END) AS DOUBLE) > a + 2 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(longitude) THEN NULL ELSE longitude END) AS DOUBLE) > a + 3 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(longitude) THEN NULL ELSE longitude END) AS DOUBLE) > a + 4 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(longitude) THEN NULL ELSE longitude END) AS DOUBLE) > a + 5 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(longitude) THEN NULL ELSE longitude END) AS DOUBLE) > a + 6 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(longitude) THEN NULL ELSE longitude END) AS DOUBLE) > a + 7 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(longitude) THEN NULL ELSE longitude END) AS DOUBLE) > a + 8 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(longitude) THEN NULL ELSE longitude END) AS DOUBLE) > a + 9 * ((b - a) / 10) THEN 1 ELSE 0 END AS bin, count(*) AS c FROM property_records, (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST((CASE WHEN isnan(longitude) THEN NULL ELSE longitude END) AS DOUBLE)) AS lo0, max(CAST((CASE WHEN isnan(longitude) THEN NULL ELSE longitude END) AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e2 WHERE CAST((CASE WHEN isnan(longitude) THEN NULL ELSE longitude END) AS DOUBLE) IS NOT NULL GROUP BY 1) n ON n.bin = g.i
UNION ALL
SELECT 'bins', 'lotsizesquarefeet', CAST(g.i AS VARCHAR), CAST(coalesce(n.c, 0) AS DOUBLE)
FROM (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST((CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END) AS DOUBLE)) AS lo0, max(CAST((CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END) AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e
CROSS JOIN range(1, 11) g(i)
LEFT JOIN (SELECT 1 + CASE WHEN CAST((CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END) AS DOUBLE) > a + 1 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END) AS DOUBLE) > a + 2 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END) AS DOUBLE) > a + 3 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END) AS DOUBLE) > a + 4 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END) AS DOUBLE) > a + 5 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END) AS DOUBLE) > a + 6 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END) AS DOUBLE) > a + 7 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END) AS DOUBLE) > a + 8 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END) AS DOUBLE) > a + 9 * ((b - a) / 10) THEN 1 ELSE 0 END AS bin, count(*) AS c FROM property_records, (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST((CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END) AS DOUBLE)) AS lo0, max(CAST((CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END) AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e2 WHERE CAST((CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END) AS DOUBLE) IS NOT NULL GROUP BY 1) n ON n.bin = g.i
UNION ALL
SELECT 'bins', 'poolcnt', CAST(g.i AS VARCHAR), CAST(coalesce(n.c, 0) AS DOUBLE)
FROM (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST((CASE WHEN isnan(poolcnt) THEN NULL ELSE poolcnt END) AS DOUBLE)) AS lo0, max(CAST((CASE WHEN isnan(poolcnt) THEN NULL ELSE poolcnt END) AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e
CROSS JOIN range(1, 11) g(i)
LEFT JOIN (SELECT 1 + CASE WHEN CAST((CASE WHEN isnan(poolcnt) THEN NULL ELSE poolcnt END) AS DOUBLE) > a + 1 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(poolcnt) THEN NULL ELSE poolcnt END) AS DOUBLE) > a + 2 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(poolcnt) THEN NULL ELSE poolcnt END) AS DOUBLE) > a + 3 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(poolcnt) THEN NULL ELSE poolcnt END) AS DOUBLE) > a + 4 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(poolcnt) THEN NULL ELSE poolcnt END) AS DOUBLE) > a + 5 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(poolcnt) THEN NULL ELSE poolcnt END) AS DOUBLE) > a + 6 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(poolcnt) THEN NULL ELSE poolcnt END) AS DOUBLE) > a + 7 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(poolcnt) THEN NULL ELSE poolcnt END) AS DOUBLE) > a + 8 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(poolcnt) THEN NULL ELSE poolcnt END) AS DOUBLE) > a + 9 * ((b - a) / 10) THEN 1 ELSE 0 END AS bin, count(*) AS c FROM property_records, (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST((CASE WHEN isnan(poolcnt) THEN NULL ELSE poolcnt END) AS DOUBLE)) AS lo0, max(CAST((CASE WHEN isnan(poolcnt) THEN NULL ELSE poolcnt END) AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e2 WHERE CAST((CASE WHEN isnan(poolcnt) THEN NULL ELSE poolcnt END) AS DOUBLE) IS NOT NULL GROUP BY 1) n ON n.bin = g.i
UNION ALL
SELECT 'bins', 'poolsizesum', CAST(g.i AS VARCHAR), CAST(coalesce(n.c, 0) AS DOUBLE)
FROM (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST((CASE WHEN isnan(poolsizesum) THEN NULL ELSE poolsizesum END) AS DOUBLE)) AS lo0, max(CAST((CASE WHEN isnan(poolsizesum) THEN NULL ELSE poolsizesum END) AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e
CROSS JOIN range(1, 11) g(i)
LEFT JOIN (SELECT 1 + CASE WHEN CAST((CASE WHEN isnan(poolsizesum) THEN NULL ELSE poolsizesum END) AS DOUBLE) > a + 1 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(poolsizesum) THEN NULL ELSE poolsizesum END) AS DOUBLE) > a + 2 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(poolsizesum) THEN NULL ELSE poolsizesum END) AS DOUBLE) > a + 3 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(poolsizesum) THEN NULL ELSE poolsizesum END) AS DOUBLE) > a + 4 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(poolsizesum) THEN NULL ELSE poolsizesum END) AS DOUBLE) > a + 5 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(poolsizesum) THEN NULL ELSE poolsizesum END) AS DOUBLE) > a + 6 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(poolsizesum) THEN NULL ELSE poolsizesum END) AS DOUBLE) > a + 7 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(poolsizesum) THEN NULL ELSE poolsizesum END) AS DOUBLE) > a + 8 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(poolsizesum) THEN NULL ELSE poolsizesum END) AS DOUBLE) > a + 9 * ((b - a) / 10) THEN 1 ELSE 0 END AS bin, count(*) AS c FROM property_records, (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST((CASE WHEN isnan(poolsizesum) THEN NULL ELSE poolsizesum END) AS DOUBLE)) AS lo0, max(CAST((CASE WHEN isnan(poolsizesum) THEN NULL ELSE poolsizesum END) AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e2 WHERE CAST((CASE WHEN isnan(poolsizesum) THEN NULL ELSE poolsizesum END) AS DOUBLE) IS NOT NULL GROUP BY 1) n ON n.bin = g.i
UNION ALL
SELECT 'bins', 'propertylandusetypeid', CAST(g.i AS VARCHAR), CAST(coalesce(n.c, 0) AS DOUBLE)
FROM (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST(propertylandusetypeid AS DOUBLE)) AS lo0, max(CAST(propertylandusetypeid AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e
CROSS JOIN range(1, 11) g(i)
LEFT JOIN (SELECT 1 + CASE WHEN CAST(propertylandusetypeid AS DOUBLE) > a + 1 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(propertylandusetypeid AS DOUBLE) > a + 2 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(propertylandusetypeid AS DOUBLE) > a + 3 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(propertylandusetypeid AS DOUBLE) > a + 4 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(propertylandusetypeid AS DOUBLE) > a + 5 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(propertylandusetypeid AS DOUBLE) > a + 6 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(propertylandusetypeid AS DOUBLE) > a + 7 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(propertylandusetypeid AS DOUBLE) > a + 8 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(propertylandusetypeid AS DOUBLE) > a + 9 * ((b - a) / 10) THEN 1 ELSE 0 END AS bin, count(*) AS c FROM property_records, (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST(propertylandusetypeid AS DOUBLE)) AS lo0, max(CAST(propertylandusetypeid AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e2 WHERE CAST(propertylandusetypeid AS DOUBLE) IS NOT NULL GROUP BY 1) n ON n.bin = g.i
UNION ALL
SELECT 'bins', 'rawcensustractandblock', CAST(g.i AS VARCHAR), CAST(coalesce(n.c, 0) AS DOUBLE)
FROM (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST((CASE WHEN isnan(rawcensustractandblock) THEN NULL ELSE rawcensustractandblock END) AS DOUBLE)) AS lo0, max(CAST((CASE WHEN isnan(rawcensustractandblock) THEN NULL ELSE rawcensustractandblock END) AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e
CROSS JOIN range(1, 11) g(i)
LEFT JOIN (SELECT 1 + CASE WHEN CAST((CASE WHEN isnan(rawcensustractandblock) THEN NULL ELSE rawcensustractandblock END) AS DOUBLE) > a + 1 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(rawcensustractandblock) THEN NULL ELSE rawcensustractandblock END) AS DOUBLE) > a + 2 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(rawcensustractandblock) THEN NULL ELSE rawcensustractandblock END) AS DOUBLE) > a + 3 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(rawcensustractandblock) THEN NULL ELSE rawcensustractandblock END) AS DOUBLE) > a + 4 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(rawcensustractandblock) THEN NULL ELSE rawcensustractandblock END) AS DOUBLE) > a + 5 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(rawcensustractandblock) THEN NULL ELSE rawcensustractandblock END) AS DOUBLE) > a + 6 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(rawcensustractandblock) THEN NULL ELSE rawcensustractandblock END) AS DOUBLE) > a + 7 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(rawcensustractandblock) THEN NULL ELSE rawcensustractandblock END) AS DOUBLE) > a + 8 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(rawcensustractandblock) THEN NULL ELSE rawcensustractandblock END) AS DOUBLE) > a + 9 * ((b - a) / 10) THEN 1 ELSE 0 END AS bin, count(*) AS c FROM property_records, (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST((CASE WHEN isnan(rawcensustractandblock) THEN NULL ELSE rawcensustractandblock END) AS DOUBLE)) AS lo0, max(CAST((CASE WHEN isnan(rawcensustractandblock) THEN NULL ELSE rawcensustractandblock END) AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e2 WHERE CAST((CASE WHEN isnan(rawcensustractandblock) THEN NULL ELSE rawcensustractandblock END) AS DOUBLE) IS NOT NULL GROUP BY 1) n ON n.bin = g.i
UNION ALL
SELECT 'bins', 'regionidcity', CAST(g.i AS VARCHAR), CAST(coalesce(n.c, 0) AS DOUBLE)
FROM (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST(regionidcity AS DOUBLE)) AS lo0, max(CAST(regionidcity AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e
CROSS JOIN range(1, 11) g(i)
LEFT JOIN (SELECT 1 + CASE WHEN CAST(regionidcity AS DOUBLE) > a + 1 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(regionidcity AS DOUBLE) > a + 2 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(regionidcity AS DOUBLE) > a + 3 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(regionidcity AS DOUBLE) > a + 4 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(regionidcity AS DOUBLE) > a + 5 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(regionidcity AS DOUBLE) > a + 6 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(regionidcity AS DOUBLE) > a + 7 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(regionidcity AS DOUBLE) > a + 8 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(regionidcity AS DOUBLE) > a + 9 * ((b - a) / 10) THEN 1 ELSE 0 END AS bin, count(*) AS c FROM property_records, (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST(regionidcity AS DOUBLE)) AS lo0, max(CAST(regionidcity AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e2 WHERE CAST(regionidcity AS DOUBLE) IS NOT NULL GROUP BY 1) n ON n.bin = g.i
UNION ALL
SELECT 'bins', 'regionidneighborhood', CAST(g.i AS VARCHAR), CAST(coalesce(n.c, 0) AS DOUBLE)
FROM (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST(regionidneighborhood AS DOUBLE)) AS lo0, max(CAST(regionidneighborhood AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e
CROSS JOIN range(1, 11) g(i)
LEFT JOIN (SELECT 1 + CASE WHEN CAST(regionidneighborhood AS DOUBLE) > a + 1 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(regionidneighborhood AS DOUBLE) > a + 2 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(regionidneighborhood AS DOUBLE) > a + 3 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(regionidneighborhood AS DOUBLE) > a + 4 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(regionidneighborhood AS DOUBLE) > a + 5 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(regionidneighborhood AS DOUBLE) > a + 6 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(regionidneighborhood AS DOUBLE) > a + 7 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(regionidneighborhood AS DOUBLE) > a + 8 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(regionidneighborhood AS DOUBLE) > a + 9 * ((b - a) / 10) THEN 1 ELSE 0 END AS bin, count(*) AS c FROM property_records, (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST(regionidneighborhood AS DOUBLE)) AS lo0, max(CAST(regionidneighborhood AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e2 WHERE CAST(regionidneighborhood AS DOUBLE) IS NOT NULL GROUP BY 1) n ON n.bin = g.i
UNION ALL
SELECT 'bins', 'regionidzip', CAST(g.i AS VARCHAR), CAST(coalesce(n.c, 0) AS DOUBLE)
FROM (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST(regionidzip AS DOUBLE)) AS lo0, max(CAST(regionidzip AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e
CROSS JOIN range(1, 11) g(i)
LEFT JOIN (SELECT 1 + CASE WHEN CAST(regionidzip AS DOUBLE) > a + 1 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(regionidzip AS DOUBLE) > a + 2 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(regionidzip AS DOUBLE) > a + 3 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(regionidzip AS DOUBLE) > a + 4 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(regionidzip AS DOUBLE) > a + 5 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(regionidzip AS DOUBLE) > a + 6 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(regionidzip AS DOUBLE) > a + 7 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(regionidzip AS DOUBLE) > a + 8 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(regionidzip AS DOUBLE) > a + 9 * ((b - a) / 10) THEN 1 ELSE 0 END AS bin, count(*) AS c FROM property_records, (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST(regionidzip AS DOUBLE)) AS lo0, max(CAST(regionidzip AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e2 WHERE CAST(regionidzip AS DOUBLE) IS NOT NULL GROUP BY 1) n ON n.bin = g.i
UNION ALL
SELECT 'bins', 'roomcnt', CAST(g.i AS VARCHAR), CAST(coalesce(n.c, 0) AS DOUBLE)
FROM (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST((CASE WHEN isnan(roomcnt) THEN NULL ELSE roomcnt END) AS DOUBLE)) AS lo0, max(CAST((CASE WHEN isnan(roomcnt) THEN NULL ELSE roomcnt END) AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e
CROSS JOIN range(1, 11) g(i)
LEFT JOIN (SELECT 1 + CASE WHEN CAST((CASE WHEN isnan(roomcnt) THEN NULL ELSE roomcnt END) AS DOUBLE) > a + 1 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(roomcnt) THEN NULL ELSE roomcnt END) AS DOUBLE) > a + 2 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(roomcnt) THEN NULL ELSE roomcnt END) AS DOUBLE) > a + 3 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(roomcnt) THEN NULL ELSE roomcnt END) AS DOUBLE) > a + 4 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(roomcnt) THEN NULL ELSE roomcnt END) AS DOUBLE) > a + 5 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(roomcnt) THEN NULL ELSE roomcnt END) AS DOUBLE) > a + 6 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(roomcnt) THEN NULL ELSE roomcnt END) AS DOUBLE) > a + 7 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(roomcnt) THEN NULL ELSE roomcnt END) AS DOUBLE) > a + 8 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(roomcnt) THEN NULL ELSE roomcnt END) AS DOUBLE) > a + 9 * ((b - a) / 10) THEN 1 ELSE 0 END AS bin, count(*) AS c FROM property_records, (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST((CASE WHEN isnan(roomcnt) THEN NULL ELSE roomcnt END) AS DOUBLE)) AS lo0, max(CAST((CASE WHEN isnan(roomcnt) THEN NULL ELSE roomcnt END) AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e2 WHERE CAST((CASE WHEN isnan(roomcnt) THEN NULL ELSE roomcnt END) AS DOUBLE) IS NOT NULL GROUP BY 1) n ON n.bin = g.i
UNION ALL
SELECT 'bins', 'storytypeid', CAST(g.i AS VARCHAR), CAST(coalesce(n.c, 0) AS DOUBLE)
FROM (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST(storytypeid AS DOUBLE)) AS lo0, max(CAST(storytypeid AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e
CROSS JOIN range(1, 11) g(i)
LEFT JOIN (SELECT 1 + CASE WHEN CAST(storytypeid AS DOUBLE) > a + 1 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(storytypeid AS DOUBLE) > a + 2 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(storytypeid AS DOUBLE) > a + 3 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(storytypeid AS DOUBLE) > a + 4 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(storytypeid AS DOUBLE) > a + 5 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(storytypeid AS DOUBLE) > a + 6 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(storytypeid AS DOUBLE) > a + 7 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(storytypeid AS DOUBLE) > a + 8 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(storytypeid AS DOUBLE) > a + 9 * ((b - a) / 10) THEN 1 ELSE 0 END AS bin, count(*) AS c FROM property_records, (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST(storytypeid AS DOUBLE)) AS lo0, max(CAST(storytypeid AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e2 WHERE CAST(storytypeid AS DOUBLE) IS NOT NULL GROUP BY 1) n ON n.bin = g.i
UNION ALL
SELECT 'bins', 'threequarterbathnbr', CAST(g.i AS VARCHAR), CAST(coalesce(n.c, 0) AS DOUBLE)
FROM (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST((CASE WHEN isnan(threequarterbathnbr) THEN NULL ELSE threequarterbathnbr END) AS DOUBLE)) AS lo0, max(CAST((CASE WHEN isnan(threequarterbathnbr) THEN NULL ELSE threequarterbathnbr END) AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e
CROSS JOIN range(1, 11) g(i)
LEFT JOIN (SELECT 1 + CASE WHEN CAST((CASE WHEN isnan(threequarterbathnbr) THEN NULL ELSE threequarterbathnbr END) AS DOUBLE) > a + 1 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(threequarterbathnbr) THEN NULL ELSE threequarterbathnbr END) AS DOUBLE) > a + 2 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(threequarterbathnbr) THEN NULL ELSE threequarterbathnbr END) AS DOUBLE) > a + 3 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(threequarterbathnbr) THEN NULL ELSE threequarterbathnbr END) AS DOUBLE) > a + 4 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(threequarterbathnbr) THEN NULL ELSE threequarterbathnbr END) AS DOUBLE) > a + 5 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(threequarterbathnbr) THEN NULL ELSE threequarterbathnbr END) AS DOUBLE) > a + 6 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(threequarterbathnbr) THEN NULL ELSE threequarterbathnbr END) AS DOUBLE) > a + 7 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(threequarterbathnbr) THEN NULL ELSE threequarterbathnbr END) AS DOUBLE) > a + 8 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(threequarterbathnbr) THEN NULL ELSE threequarterbathnbr END) AS DOUBLE) > a + 9 * ((b - a) / 10) THEN 1 ELSE 0 END AS bin, count(*) AS c FROM property_records, (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST((CASE WHEN isnan(threequarterbathnbr) THEN NULL ELSE threequarterbathnbr END) AS DOUBLE)) AS lo0, max(CAST((CASE WHEN isnan(threequarterbathnbr) THEN NULL ELSE threequarterbathnbr END) AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e2 WHERE CAST((CASE WHEN isnan(threequarterbathnbr) THEN NULL ELSE threequarterbathnbr END) AS DOUBLE) IS NOT NULL GROUP BY 1) n ON n.bin = g.i
UNION ALL
SELECT 'bins', 'typeconstructiontypeid', CAST(g.i AS VARCHAR), CAST(coalesce(n.c, 0) AS DOUBLE)
FROM (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST(typeconstructiontypeid AS DOUBLE)) AS lo0, max(CAST(typeconstructiontypeid AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e
CROSS JOIN range(1, 11) g(i)
LEFT JOIN (SELECT 1 + CASE WHEN CAST(typeconstructiontypeid AS DOUBLE) > a + 1 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(typeconstructiontypeid AS DOUBLE) > a + 2 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(typeconstructiontypeid AS DOUBLE) > a + 3 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(typeconstructiontypeid AS DOUBLE) > a + 4 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(typeconstructiontypeid AS DOUBLE) > a + 5 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(typeconstructiontypeid AS DOUBLE) > a + 6 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(typeconstructiontypeid AS DOUBLE) > a + 7 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(typeconstructiontypeid AS DOUBLE) > a + 8 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(typeconstructiontypeid AS DOUBLE) > a + 9 * ((b - a) / 10) THEN 1 ELSE 0 END AS bin, count(*) AS c FROM property_records, (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST(typeconstructiontypeid AS DOUBLE)) AS lo0, max(CAST(typeconstructiontypeid AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e2 WHERE CAST(typeconstructiontypeid AS DOUBLE) IS NOT NULL GROUP BY 1) n ON n.bin = g.i
UNION ALL
SELECT 'bins', 'unitcnt', CAST(g.i AS VARCHAR), CAST(coalesce(n.c, 0) AS DOUBLE)
FROM (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST((CASE WHEN isnan(unitcnt) THEN NULL ELSE unitcnt END) AS DOUBLE)) AS lo0, max(CAST((CASE WHEN isnan(unitcnt) THEN NULL ELSE unitcnt END) AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e
CROSS JOIN range(1, 11) g(i)
LEFT JOIN (SELECT 1 + CASE WHEN CAST((CASE WHEN isnan(unitcnt) THEN NULL ELSE unitcnt END) AS DOUBLE) > a + 1 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(unitcnt) THEN NULL ELSE unitcnt END) AS DOUBLE) > a + 2 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(unitcnt) THEN NULL ELSE unitcnt END) AS DOUBLE) > a + 3 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(unitcnt) THEN NULL ELSE unitcnt END) AS DOUBLE) > a + 4 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(unitcnt) THEN NULL ELSE unitcnt END) AS DOUBLE) > a + 5 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(unitcnt) THEN NULL ELSE unitcnt END) AS DOUBLE) > a + 6 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(unitcnt) THEN NULL ELSE unitcnt END) AS DOUBLE) > a + 7 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(unitcnt) THEN NULL ELSE unitcnt END) AS DOUBLE) > a + 8 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(unitcnt) THEN NULL ELSE unitcnt END) AS DOUBLE) > a + 9 * ((b - a) / 10) THEN 1 ELSE 0 END AS bin, count(*) AS c FROM property_records, (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST((CASE WHEN isnan(unitcnt) THEN NULL ELSE unitcnt END) AS DOUBLE)) AS lo0, max(CAST((CASE WHEN isnan(unitcnt) THEN NULL ELSE unitcnt END) AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e2 WHERE CAST((CASE WHEN isnan(unitcnt) THEN NULL ELSE unitcnt END) AS DOUBLE) IS NOT NULL GROUP BY 1) n ON n.bin = g.i
UNION ALL
SELECT 'bins', 'yardbuildingsqft17', CAST(g.i AS VARCHAR), CAST(coalesce(n.c, 0) AS DOUBLE)
FROM (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST((CASE WHEN isnan(yardbuildingsqft17) THEN NULL ELSE yardbuildingsqft17 END) AS DOUBLE)) AS lo0, max(CAST((CASE WHEN isnan(yardbuildingsqft17) THEN NULL ELSE yardbuildingsqft17 END) AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e
CROSS JOIN range(1, 11) g(i)
LEFT JOIN (SELECT 1 + CASE WHEN CAST((CASE WHEN isnan(yardbuildingsqft17) THEN NULL ELSE yardbuildingsqft17 END) AS DOUBLE) > a + 1 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(yardbuildingsqft17) THEN NULL ELSE yardbuildingsqft17 END) AS DOUBLE) > a + 2 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(yardbuildingsqft17) THEN NULL ELSE yardbuildingsqft17 END) AS DOUBLE) > a + 3 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(yardbuildingsqft17) THEN NULL ELSE yardbuildingsqft17 END) AS DOUBLE) > a + 4 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(yardbuildingsqft17) THEN NULL ELSE yardbuildingsqft17 END) AS DOUBLE) > a + 5 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(yardbuildingsqft17) THEN NULL ELSE yardbuildingsqft17 END) AS DOUBLE) > a + 6 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(yardbuildingsqft17) THEN NULL ELSE yardbuildingsqft17 END) AS DOUBLE) > a + 7 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(yardbuildingsqft17) THEN NULL ELSE yardbuildingsqft17 END) AS DOUBLE) > a + 8 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(yardbuildingsqft17) THEN NULL ELSE yardbuildingsqft17 END) AS DOUBLE) > a + 9 * ((b - a) / 10) THEN 1 ELSE 0 END AS bin, count(*) AS c FROM property_records, (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST((CASE WHEN isnan(yardbuildingsqft17) THEN NULL ELSE yardbuildingsqft17 END) AS DOUBLE)) AS lo0, max(CAST((CASE WHEN isnan(yardbuildingsqft17) THEN NULL ELSE yardbuildingsqft17 END) AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e2 WHERE CAST((CASE WHEN isnan(yardbuildingsqft17) THEN NULL ELSE yardbuildingsqft17 END) AS DOUBLE) IS NOT NULL GROUP BY 1) n ON n.bin = g.i
UNION ALL
SELECT 'bins', 'yearbuilt', CAST(g.i AS VARCHAR), CAST(coalesce(n.c, 0) AS DOUBLE)
FROM (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST(yearbuilt AS DOUBLE)) AS lo0, max(CAST(yearbuilt AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e
CROSS JOIN range(1, 11) g(i)
LEFT JOIN (SELECT 1 + CASE WHEN CAST(yearbuilt AS DOUBLE) > a + 1 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(yearbuilt AS DOUBLE) > a + 2 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(yearbuilt AS DOUBLE) > a + 3 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(yearbuilt AS DOUBLE) > a + 4 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(yearbuilt AS DOUBLE) > a + 5 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(yearbuilt AS DOUBLE) > a + 6 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(yearbuilt AS DOUBLE) > a + 7 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(yearbuilt AS DOUBLE) > a + 8 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(yearbuilt AS DOUBLE) > a + 9 * ((b - a) / 10) THEN 1 ELSE 0 END AS bin, count(*) AS c FROM property_records, (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST(yearbuilt AS DOUBLE)) AS lo0, max(CAST(yearbuilt AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e2 WHERE CAST(yearbuilt AS DOUBLE) IS NOT NULL GROUP BY 1) n ON n.bin = g.i
UNION ALL
SELECT 'bins', 'numberofstories', CAST(g.i AS VARCHAR), CAST(coalesce(n.c, 0) AS DOUBLE)
FROM (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST((CASE WHEN isnan(numberofstories) THEN NULL ELSE numberofstories END) AS DOUBLE)) AS lo0, max(CAST((CASE WHEN isnan(numberofstories) THEN NULL ELSE numberofstories END) AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e
CROSS JOIN range(1, 11) g(i)
LEFT JOIN (SELECT 1 + CASE WHEN CAST((CASE WHEN isnan(numberofstories) THEN NULL ELSE numberofstories END) AS DOUBLE) > a + 1 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(numberofstories) THEN NULL ELSE numberofstories END) AS DOUBLE) > a + 2 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(numberofstories) THEN NULL ELSE numberofstories END) AS DOUBLE) > a + 3 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(numberofstories) THEN NULL ELSE numberofstories END) AS DOUBLE) > a + 4 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(numberofstories) THEN NULL ELSE numberofstories END) AS DOUBLE) > a + 5 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(numberofstories) THEN NULL ELSE numberofstories END) AS DOUBLE) > a + 6 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(numberofstories) THEN NULL ELSE numberofstories END) AS DOUBLE) > a + 7 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(numberofstories) THEN NULL ELSE numberofstories END) AS DOUBLE) > a + 8 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(numberofstories) THEN NULL ELSE numberofstories END) AS DOUBLE) > a + 9 * ((b - a) / 10) THEN 1 ELSE 0 END AS bin, count(*) AS c FROM property_records, (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST((CASE WHEN isnan(numberofstories) THEN NULL ELSE numberofstories END) AS DOUBLE)) AS lo0, max(CAST((CASE WHEN isnan(numberofstories) THEN NULL ELSE numberofstories END) AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e2 WHERE CAST((CASE WHEN isnan(numberofstories) THEN NULL ELSE numberofstories END) AS DOUBLE) IS NOT NULL GROUP BY 1) n ON n.bin = g.i
UNION ALL
SELECT 'bins', 'structuretaxvaluedollarcnt', CAST(g.i AS VARCHAR), CAST(coalesce(n.c, 0) AS DOUBLE)
FROM (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST((CASE WHEN isnan(structuretaxvaluedollarcnt) THEN NULL ELSE structuretaxvaluedollarcnt END) AS DOUBLE)) AS lo0, max(CAST((CASE WHEN isnan(structuretaxvaluedollarcnt) THEN NULL ELSE structuretaxvaluedollarcnt END) AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e
CROSS JOIN range(1, 11) g(i)
LEFT JOIN (SELECT 1 + CASE WHEN CAST((CASE WHEN isnan(structuretaxvaluedollarcnt) THEN NULL ELSE structuretaxvaluedollarcnt END) AS DOUBLE) > a + 1 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(structuretaxvaluedollarcnt) THEN NULL ELSE structuretaxvaluedollarcnt END) AS DOUBLE) > a + 2 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(structuretaxvaluedollarcnt) THEN NULL ELSE structuretaxvaluedollarcnt END) AS DOUBLE) > a + 3 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(structuretaxvaluedollarcnt) THEN NULL ELSE structuretaxvaluedollarcnt END) AS DOUBLE) > a + 4 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(structuretaxvaluedollarcnt) THEN NULL ELSE structuretaxvaluedollarcnt END) AS DOUBLE) > a + 5 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(structuretaxvaluedollarcnt) THEN NULL ELSE structuretaxvaluedollarcnt END) AS DOUBLE) > a + 6 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(structuretaxvaluedollarcnt) THEN NULL ELSE structuretaxvaluedollarcnt END) AS DOUBLE) > a + 7 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(structuretaxvaluedollarcnt) THEN NULL ELSE structuretaxvaluedollarcnt END) AS DOUBLE) > a + 8 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(structuretaxvaluedollarcnt) THEN NULL ELSE structuretaxvaluedollarcnt END) AS DOUBLE) > a + 9 * ((b - a) / 10) THEN 1 ELSE 0 END AS bin, count(*) AS c FROM property_records, (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST((CASE WHEN isnan(structuretaxvaluedollarcnt) THEN NULL ELSE structuretaxvaluedollarcnt END) AS DOUBLE)) AS lo0, max(CAST((CASE WHEN isnan(structuretaxvaluedollarcnt) THEN NULL ELSE structuretaxvaluedollarcnt END) AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e2 WHERE CAST((CASE WHEN isnan(structuretaxvaluedollarcnt) THEN NULL ELSE structuretaxvaluedollarcnt END) AS DOUBLE) IS NOT NULL GROUP BY 1) n ON n.bin = g.i
UNION ALL
SELECT 'bins', 'taxvaluedollarcnt', CAST(g.i AS VARCHAR), CAST(coalesce(n.c, 0) AS DOUBLE)
FROM (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST((CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END) AS DOUBLE)) AS lo0, max(CAST((CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END) AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e
CROSS JOIN range(1, 11) g(i)
LEFT JOIN (SELECT 1 + CASE WHEN CAST((CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END) AS DOUBLE) > a + 1 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END) AS DOUBLE) > a + 2 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END) AS DOUBLE) > a + 3 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END) AS DOUBLE) > a + 4 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END) AS DOUBLE) > a + 5 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END) AS DOUBLE) > a + 6 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END) AS DOUBLE) > a + 7 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END) AS DOUBLE) > a + 8 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END) AS DOUBLE) > a + 9 * ((b - a) / 10) THEN 1 ELSE 0 END AS bin, count(*) AS c FROM property_records, (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST((CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END) AS DOUBLE)) AS lo0, max(CAST((CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END) AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e2 WHERE CAST((CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END) AS DOUBLE) IS NOT NULL GROUP BY 1) n ON n.bin = g.i
UNION ALL
SELECT 'bins', 'assessmentyear', CAST(g.i AS VARCHAR), CAST(coalesce(n.c, 0) AS DOUBLE)
FROM (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST(assessmentyear AS DOUBLE)) AS lo0, max(CAST(assessmentyear AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e
CROSS JOIN range(1, 11) g(i)
LEFT JOIN (SELECT 1 + CASE WHEN CAST(assessmentyear AS DOUBLE) > a + 1 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(assessmentyear AS DOUBLE) > a + 2 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(assessmentyear AS DOUBLE) > a + 3 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(assessmentyear AS DOUBLE) > a + 4 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(assessmentyear AS DOUBLE) > a + 5 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(assessmentyear AS DOUBLE) > a + 6 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(assessmentyear AS DOUBLE) > a + 7 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(assessmentyear AS DOUBLE) > a + 8 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(assessmentyear AS DOUBLE) > a + 9 * ((b - a) / 10) THEN 1 ELSE 0 END AS bin, count(*) AS c FROM property_records, (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST(assessmentyear AS DOUBLE)) AS lo0, max(CAST(assessmentyear AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e2 WHERE CAST(assessmentyear AS DOUBLE) IS NOT NULL GROUP BY 1) n ON n.bin = g.i
UNION ALL
SELECT 'bins', 'landtaxvaluedollarcnt', CAST(g.i AS VARCHAR), CAST(coalesce(n.c, 0) AS DOUBLE)
FROM (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST((CASE WHEN isnan(landtaxvaluedollarcnt) THEN NULL ELSE landtaxvaluedollarcnt END) AS DOUBLE)) AS lo0, max(CAST((CASE WHEN isnan(landtaxvaluedollarcnt) THEN NULL ELSE landtaxvaluedollarcnt END) AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e
CROSS JOIN range(1, 11) g(i)
LEFT JOIN (SELECT 1 + CASE WHEN CAST((CASE WHEN isnan(landtaxvaluedollarcnt) THEN NULL ELSE landtaxvaluedollarcnt END) AS DOUBLE) > a + 1 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(landtaxvaluedollarcnt) THEN NULL ELSE landtaxvaluedollarcnt END) AS DOUBLE) > a + 2 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(landtaxvaluedollarcnt) THEN NULL ELSE landtaxvaluedollarcnt END) AS DOUBLE) > a + 3 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(landtaxvaluedollarcnt) THEN NULL ELSE landtaxvaluedollarcnt END) AS DOUBLE) > a + 4 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(landtaxvaluedollarcnt) THEN NULL ELSE landtaxvaluedollarcnt END) AS DOUBLE) > a + 5 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(landtaxvaluedollarcnt) THEN NULL ELSE landtaxvaluedollarcnt END) AS DOUBLE) > a + 6 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(landtaxvaluedollarcnt) THEN NULL ELSE landtaxvaluedollarcnt END) AS DOUBLE) > a + 7 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(landtaxvaluedollarcnt) THEN NULL ELSE landtaxvaluedollarcnt END) AS DOUBLE) > a + 8 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(landtaxvaluedollarcnt) THEN NULL ELSE landtaxvaluedollarcnt END) AS DOUBLE) > a + 9 * ((b - a) / 10) THEN 1 ELSE 0 END AS bin, count(*) AS c FROM property_records, (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST((CASE WHEN isnan(landtaxvaluedollarcnt) THEN NULL ELSE landtaxvaluedollarcnt END) AS DOUBLE)) AS lo0, max(CAST((CASE WHEN isnan(landtaxvaluedollarcnt) THEN NULL ELSE landtaxvaluedollarcnt END) AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e2 WHERE CAST((CASE WHEN isnan(landtaxvaluedollarcnt) THEN NULL ELSE landtaxvaluedollarcnt END) AS DOUBLE) IS NOT NULL GROUP BY 1) n ON n.bin = g.i
UNION ALL
SELECT 'bins', 'taxamount', CAST(g.i AS VARCHAR), CAST(coalesce(n.c, 0) AS DOUBLE)
FROM (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST((CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END) AS DOUBLE)) AS lo0, max(CAST((CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END) AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e
CROSS JOIN range(1, 11) g(i)
LEFT JOIN (SELECT 1 + CASE WHEN CAST((CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END) AS DOUBLE) > a + 1 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END) AS DOUBLE) > a + 2 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END) AS DOUBLE) > a + 3 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END) AS DOUBLE) > a + 4 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END) AS DOUBLE) > a + 5 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END) AS DOUBLE) > a + 6 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END) AS DOUBLE) > a + 7 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END) AS DOUBLE) > a + 8 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END) AS DOUBLE) > a + 9 * ((b - a) / 10) THEN 1 ELSE 0 END AS bin, count(*) AS c FROM property_records, (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST((CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END) AS DOUBLE)) AS lo0, max(CAST((CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END) AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e2 WHERE CAST((CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END) AS DOUBLE) IS NOT NULL GROUP BY 1) n ON n.bin = g.i
UNION ALL
SELECT 'bins', 'taxdelinquencyyear', CAST(g.i AS VARCHAR), CAST(coalesce(n.c, 0) AS DOUBLE)
FROM (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST(taxdelinquencyyear AS DOUBLE)) AS lo0, max(CAST(taxdelinquencyyear AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e
CROSS JOIN range(1, 11) g(i)
LEFT JOIN (SELECT 1 + CASE WHEN CAST(taxdelinquencyyear AS DOUBLE) > a + 1 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(taxdelinquencyyear AS DOUBLE) > a + 2 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(taxdelinquencyyear AS DOUBLE) > a + 3 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(taxdelinquencyyear AS DOUBLE) > a + 4 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(taxdelinquencyyear AS DOUBLE) > a + 5 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(taxdelinquencyyear AS DOUBLE) > a + 6 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(taxdelinquencyyear AS DOUBLE) > a + 7 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(taxdelinquencyyear AS DOUBLE) > a + 8 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(taxdelinquencyyear AS DOUBLE) > a + 9 * ((b - a) / 10) THEN 1 ELSE 0 END AS bin, count(*) AS c FROM property_records, (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST(taxdelinquencyyear AS DOUBLE)) AS lo0, max(CAST(taxdelinquencyyear AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e2 WHERE CAST(taxdelinquencyyear AS DOUBLE) IS NOT NULL GROUP BY 1) n ON n.bin = g.i
UNION ALL
SELECT 'bins', 'censustractandblock', CAST(g.i AS VARCHAR), CAST(coalesce(n.c, 0) AS DOUBLE)
FROM (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST((CASE WHEN isnan(censustractandblock) THEN NULL ELSE censustractandblock END) AS DOUBLE)) AS lo0, max(CAST((CASE WHEN isnan(censustractandblock) THEN NULL ELSE censustractandblock END) AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e
CROSS JOIN range(1, 11) g(i)
LEFT JOIN (SELECT 1 + CASE WHEN CAST((CASE WHEN isnan(censustractandblock) THEN NULL ELSE censustractandblock END) AS DOUBLE) > a + 1 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(censustractandblock) THEN NULL ELSE censustractandblock END) AS DOUBLE) > a + 2 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(censustractandblock) THEN NULL ELSE censustractandblock END) AS DOUBLE) > a + 3 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(censustractandblock) THEN NULL ELSE censustractandblock END) AS DOUBLE) > a + 4 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(censustractandblock) THEN NULL ELSE censustractandblock END) AS DOUBLE) > a + 5 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(censustractandblock) THEN NULL ELSE censustractandblock END) AS DOUBLE) > a + 6 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(censustractandblock) THEN NULL ELSE censustractandblock END) AS DOUBLE) > a + 7 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(censustractandblock) THEN NULL ELSE censustractandblock END) AS DOUBLE) > a + 8 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(censustractandblock) THEN NULL ELSE censustractandblock END) AS DOUBLE) > a + 9 * ((b - a) / 10) THEN 1 ELSE 0 END AS bin, count(*) AS c FROM property_records, (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM (SELECT min(CAST((CASE WHEN isnan(censustractandblock) THEN NULL ELSE censustractandblock END) AS DOUBLE)) AS lo0, max(CAST((CASE WHEN isnan(censustractandblock) THEN NULL ELSE censustractandblock END) AS DOUBLE)) AS hi0 FROM property_records) WHERE lo0 IS NOT NULL) e2 WHERE CAST((CASE WHEN isnan(censustractandblock) THEN NULL ELSE censustractandblock END) AS DOUBLE) IS NOT NULL GROUP BY 1) n ON n.bin = g.i
