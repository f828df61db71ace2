-- Count, mean, std, min, quartiles and max of every numeric property column but id.
SELECT 'parcelid' AS "column", CAST(count(CAST(parcelid AS DOUBLE)) AS BIGINT) AS count, avg(CAST(parcelid AS DOUBLE)) AS mean, stddev_samp(CAST(parcelid AS DOUBLE)) AS std,
  min(CAST(parcelid AS DOUBLE)) AS min, quantile_cont(CAST(parcelid AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(parcelid AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(parcelid AS DOUBLE), 0.75) AS q75, max(CAST(parcelid AS DOUBLE)) AS max
FROM property_records
UNION ALL
SELECT 'fips' AS "column", CAST(count(CAST(fips AS DOUBLE)) AS BIGINT) AS count, avg(CAST(fips AS DOUBLE)) AS mean, stddev_samp(CAST(fips AS DOUBLE)) AS std,
  min(CAST(fips AS DOUBLE)) AS min, quantile_cont(CAST(fips AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(fips AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(fips AS DOUBLE), 0.75) AS q75, max(CAST(fips AS DOUBLE)) AS max
FROM property_records
UNION ALL
SELECT 'regionidcounty' AS "column", CAST(count(CAST(regionidcounty AS DOUBLE)) AS BIGINT) AS count, avg(CAST(regionidcounty AS DOUBLE)) AS mean, stddev_samp(CAST(regionidcounty AS DOUBLE)) AS std,
  min(CAST(regionidcounty AS DOUBLE)) AS min, quantile_cont(CAST(regionidcounty AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(regionidcounty AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(regionidcounty AS DOUBLE), 0.75) AS q75, max(CAST(regionidcounty AS DOUBLE)) AS max
FROM property_records
UNION ALL
SELECT 'airconditioningtypeid' AS "column", CAST(count(CAST(airconditioningtypeid AS DOUBLE)) AS BIGINT) AS count, avg(CAST(airconditioningtypeid AS DOUBLE)) AS mean, stddev_samp(CAST(airconditioningtypeid AS DOUBLE)) AS std,
  min(CAST(airconditioningtypeid AS DOUBLE)) AS min, quantile_cont(CAST(airconditioningtypeid AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(airconditioningtypeid AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(airconditioningtypeid AS DOUBLE), 0.75) AS q75, max(CAST(airconditioningtypeid AS DOUBLE)) AS max
FROM property_records
UNION ALL
SELECT 'architecturalstyletypeid' AS "column", CAST(count(CAST(architecturalstyletypeid AS DOUBLE)) AS BIGINT) AS count, avg(CAST(architecturalstyletypeid AS DOUBLE)) AS mean, stddev_samp(CAST(architecturalstyletypeid AS DOUBLE)) AS std,
  min(CAST(architecturalstyletypeid AS DOUBLE)) AS min, quantile_cont(CAST(architecturalstyletypeid AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(architecturalstyletypeid AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(architecturalstyletypeid AS DOUBLE), 0.75) AS q75, max(CAST(architecturalstyletypeid AS DOUBLE)) AS max
FROM property_records
UNION ALL
SELECT 'basementsqft' AS "column", CAST(count(CAST((CASE WHEN isnan(basementsqft) THEN NULL ELSE basementsqft END) AS DOUBLE)) AS BIGINT) AS count, avg(CAST((CASE WHEN isnan(basementsqft) THEN NULL ELSE basementsqft END) AS DOUBLE)) AS mean, stddev_samp(CAST((CASE WHEN isnan(basementsqft) THEN NULL ELSE basementsqft END) AS DOUBLE)) AS std,
  min(CAST((CASE WHEN isnan(basementsqft) THEN NULL ELSE basementsqft END) AS DOUBLE)) AS min, quantile_cont(CAST((CASE WHEN isnan(basementsqft) THEN NULL ELSE basementsqft END) AS DOUBLE), 0.25) AS q25, quantile_cont(CAST((CASE WHEN isnan(basementsqft) THEN NULL ELSE basementsqft END) AS DOUBLE), 0.5) AS q50, quantile_cont(CAST((CASE WHEN isnan(basementsqft) THEN NULL ELSE basementsqft END) AS DOUBLE), 0.75) AS q75, max(CAST((CASE WHEN isnan(basementsqft) THEN NULL ELSE basementsqft END) AS DOUBLE)) AS max
FROM property_records
UNION ALL
SELECT 'bathroomcnt' AS "column", CAST(count(CAST((CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END) AS DOUBLE)) AS BIGINT) AS count, avg(CAST((CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END) AS DOUBLE)) AS mean, stddev_samp(CAST((CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END) AS DOUBLE)) AS std,
  min(CAST((CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END) AS DOUBLE)) AS min, quantile_cont(CAST((CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END) AS DOUBLE), 0.25) AS q25, quantile_cont(CAST((CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END) AS DOUBLE), 0.5) AS q50, quantile_cont(CAST((CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END) AS DOUBLE), 0.75) AS q75, max(CAST((CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END) AS DOUBLE)) AS max
FROM property_records
UNION ALL
SELECT 'bedroomcnt' AS "column", CAST(count(CAST((CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END) AS DOUBLE)) AS BIGINT) AS count, avg(CAST((CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END) AS DOUBLE)) AS mean, stddev_samp(CAST((CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END) AS DOUBLE)) AS std,
  min(CAST((CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END) AS DOUBLE)) AS min, quantile_cont(CAST((CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END) AS DOUBLE), 0.25) AS q25, quantile_cont(CAST((CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END) AS DOUBLE), 0.5) AS q50, quantile_cont(CAST((CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END) AS DOUBLE), 0.75) AS q75, max(CAST((CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END) AS DOUBLE)) AS max
FROM property_records
UNION ALL
SELECT 'buildingclasstypeid' AS "column", CAST(count(CAST(buildingclasstypeid AS DOUBLE)) AS BIGINT) AS count, avg(CAST(buildingclasstypeid AS DOUBLE)) AS mean, stddev_samp(CAST(buildingclasstypeid AS DOUBLE)) AS std,
  min(CAST(buildingclasstypeid AS DOUBLE)) AS min, quantile_cont(CAST(buildingclasstypeid AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(buildingclasstypeid AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(buildingclasstypeid AS DOUBLE), 0.75) AS q75, max(CAST(buildingclasstypeid AS DOUBLE)) AS max
FROM property_records
UNION ALL
SELECT 'buildingqualitytypeid' AS "column", CAST(count(CAST(buildingqualitytypeid AS DOUBLE)) AS BIGINT) AS count, avg(CAST(buildingqualitytypeid AS DOUBLE)) AS mean, stddev_samp(CAST(buildingqualitytypeid AS DOUBLE)) AS std,
  min(CAST(buildingqualitytypeid AS DOUBLE)) AS min, quantile_cont(CAST(buildingqualitytypeid AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(buildingqualitytypeid AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(buildingqualitytypeid AS DOUBLE), 0.75) AS q75, max(CAST(buildingqualitytypeid AS DOUBLE)) AS max
FROM property_records
UNION ALL
SELECT 'calculatedbathnbr' AS "column", CAST(count(CAST((CASE WHEN isnan(calculatedbathnbr) THEN NULL ELSE calculatedbathnbr END) AS DOUBLE)) AS BIGINT) AS count, avg(CAST((CASE WHEN isnan(calculatedbathnbr) THEN NULL ELSE calculatedbathnbr END) AS DOUBLE)) AS mean, stddev_samp(CAST((CASE WHEN isnan(calculatedbathnbr) THEN NULL ELSE calculatedbathnbr END) AS DOUBLE)) AS std,
  min(CAST((CASE WHEN isnan(calculatedbathnbr) THEN NULL ELSE calculatedbathnbr END) AS DOUBLE)) AS min, quantile_cont(CAST((CASE WHEN isnan(calculatedbathnbr) THEN NULL ELSE calculatedbathnbr END) AS DOUBLE), 0.25) AS q25, quantile_cont(CAST((CASE WHEN isnan(calculatedbathnbr) THEN NULL ELSE calculatedbathnbr END) AS DOUBLE), 0.5) AS q50, quantile_cont(CAST((CASE WHEN isnan(calculatedbathnbr) THEN NULL ELSE calculatedbathnbr END) AS DOUBLE), 0.75) AS q75, max(CAST((CASE WHEN isnan(calculatedbathnbr) THEN NULL ELSE calculatedbathnbr END) AS DOUBLE)) AS max
FROM property_records
UNION ALL
SELECT 'decktypeid' AS "column", CAST(count(CAST(decktypeid AS DOUBLE)) AS BIGINT) AS count, avg(CAST(decktypeid AS DOUBLE)) AS mean, stddev_samp(CAST(decktypeid AS DOUBLE)) AS std,
  min(CAST(decktypeid AS DOUBLE)) AS min, quantile_cont(CAST(decktypeid AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(decktypeid AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(decktypeid AS DOUBLE), 0.75) AS q75, max(CAST(decktypeid AS DOUBLE)) AS max
FROM property_records
UNION ALL
SELECT 'calculatedfinishedsquarefeet' AS "column", CAST(count(CAST((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END) AS DOUBLE)) AS BIGINT) AS count, avg(CAST((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END) AS DOUBLE)) AS mean, stddev_samp(CAST((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END) AS DOUBLE)) AS std,
  min(CAST((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END) AS DOUBLE)) AS min, quantile_cont(CAST((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END) AS DOUBLE), 0.25) AS q25, quantile_cont(CAST((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END) AS DOUBLE), 0.5) AS q50, quantile_cont(CAST((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END) AS DOUBLE), 0.75) AS q75, max(CAST((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END) AS DOUBLE)) AS max
FROM property_records
UNION ALL
SELECT 'finishedsquarefeet12' AS "column", CAST(count(CAST((CASE WHEN isnan(finishedsquarefeet12) THEN NULL ELSE finishedsquarefeet12 END) AS DOUBLE)) AS BIGINT) AS count, avg(CAST((CASE WHEN isnan(finishedsquarefeet12) THEN NULL ELSE finishedsquarefeet12 END) AS DOUBLE)) AS mean, stddev_samp(CAST((CASE WHEN isnan(finishedsquarefeet12) THEN NULL ELSE finishedsquarefeet12 END) AS DOUBLE)) AS std,
  min(CAST((CASE WHEN isnan(finishedsquarefeet12) THEN NULL ELSE finishedsquarefeet12 END) AS DOUBLE)) AS min, quantile_cont(CAST((CASE WHEN isnan(finishedsquarefeet12) THEN NULL ELSE finishedsquarefeet12 END) AS DOUBLE), 0.25) AS q25, quantile_cont(CAST((CASE WHEN isnan(finishedsquarefeet12) THEN NULL ELSE finishedsquarefeet12 END) AS DOUBLE), 0.5) AS q50, quantile_cont(CAST((CASE WHEN isnan(finishedsquarefeet12) THEN NULL ELSE finishedsquarefeet12 END) AS DOUBLE), 0.75) AS q75, max(CAST((CASE WHEN isnan(finishedsquarefeet12) THEN NULL ELSE finishedsquarefeet12 END) AS DOUBLE)) AS max
FROM property_records
UNION ALL
SELECT 'finishedsquarefeet15' AS "column", CAST(count(CAST((CASE WHEN isnan(finishedsquarefeet15) THEN NULL ELSE finishedsquarefeet15 END) AS DOUBLE)) AS BIGINT) AS count, avg(CAST((CASE WHEN isnan(finishedsquarefeet15) THEN NULL ELSE finishedsquarefeet15 END) AS DOUBLE)) AS mean, stddev_samp(CAST((CASE WHEN isnan(finishedsquarefeet15) THEN NULL ELSE finishedsquarefeet15 END) AS DOUBLE)) AS std,
  min(CAST((CASE WHEN isnan(finishedsquarefeet15) THEN NULL ELSE finishedsquarefeet15 END) AS DOUBLE)) AS min, quantile_cont(CAST((CASE WHEN isnan(finishedsquarefeet15) THEN NULL ELSE finishedsquarefeet15 END) AS DOUBLE), 0.25) AS q25, quantile_cont(CAST((CASE WHEN isnan(finishedsquarefeet15) THEN NULL ELSE finishedsquarefeet15 END) AS DOUBLE), 0.5) AS q50, quantile_cont(CAST((CASE WHEN isnan(finishedsquarefeet15) THEN NULL ELSE finishedsquarefeet15 END) AS DOUBLE), 0.75) AS q75, max(CAST((CASE WHEN isnan(finishedsquarefeet15) THEN NULL ELSE finishedsquarefeet15 END) AS DOUBLE)) AS max
FROM property_records
UNION ALL
SELECT 'finishedsquarefeet50' AS "column", CAST(count(CAST((CASE WHEN isnan(finishedsquarefeet50) THEN NULL ELSE finishedsquarefeet50 END) AS DOUBLE)) AS BIGINT) AS count, avg(CAST((CASE WHEN isnan(finishedsquarefeet50) THEN NULL ELSE finishedsquarefeet50 END) AS DOUBLE)) AS mean, stddev_samp(CAST((CASE WHEN isnan(finishedsquarefeet50) THEN NULL ELSE finishedsquarefeet50 END) AS DOUBLE)) AS std,
  min(CAST((CASE WHEN isnan(finishedsquarefeet50) THEN NULL ELSE finishedsquarefeet50 END) AS DOUBLE)) AS min, quantile_cont(CAST((CASE WHEN isnan(finishedsquarefeet50) THEN NULL ELSE finishedsquarefeet50 END) AS DOUBLE), 0.25) AS q25, quantile_cont(CAST((CASE WHEN isnan(finishedsquarefeet50) THEN NULL ELSE finishedsquarefeet50 END) AS DOUBLE), 0.5) AS q50, quantile_cont(CAST((CASE WHEN isnan(finishedsquarefeet50) THEN NULL ELSE finishedsquarefeet50 END) AS DOUBLE), 0.75) AS q75, max(CAST((CASE WHEN isnan(finishedsquarefeet50) THEN NULL ELSE finishedsquarefeet50 END) AS DOUBLE)) AS max
FROM property_records
UNION ALL
SELECT 'fireplacecnt' AS "column", CAST(count(CAST((CASE WHEN isnan(fireplacecnt) THEN NULL ELSE fireplacecnt END) AS DOUBLE)) AS BIGINT) AS count, avg(CAST((CASE WHEN isnan(fireplacecnt) THEN NULL ELSE fireplacecnt END) AS DOUBLE)) AS mean, stddev_samp(CAST((CASE WHEN isnan(fireplacecnt) THEN NULL ELSE fireplacecnt END) AS DOUBLE)) AS std,
  min(CAST((CASE WHEN isnan(fireplacecnt) THEN NULL ELSE fireplacecnt END) AS DOUBLE)) AS min, quantile_cont(CAST((CASE WHEN isnan(fireplacecnt) THEN NULL ELSE fireplacecnt END) AS DOUBLE), 0.25) AS q25, quantile_cont(CAST((CASE WHEN isnan(fireplacecnt) THEN NULL ELSE fireplacecnt END) AS DOUBLE), 0.5) AS q50, quantile_cont(CAST((CASE WHEN isnan(fireplacecnt) THEN NULL ELSE fireplacecnt END) AS DOUBLE), 0.75) AS q75, max(CAST((CASE WHEN isnan(fireplacecnt) THEN NULL ELSE fireplacecnt END) AS DOUBLE)) AS max
FROM property_records
UNION ALL
SELECT 'fullbathcnt' AS "column", CAST(count(CAST((CASE WHEN isnan(fullbathcnt) THEN NULL ELSE fullbathcnt END) AS DOUBLE)) AS BIGINT) AS count, avg(CAST((CASE WHEN isnan(fullbathcnt) THEN NULL ELSE fullbathcnt END) AS DOUBLE)) AS mean, stddev_samp(CAST((CASE WHEN isnan(fullbathcnt) THEN NULL ELSE fullbathcnt END) AS DOUBLE)) AS std,
  min(CAST((CASE WHEN isnan(fullbathcnt) THEN NULL ELSE fullbathcnt END) AS DOUBLE)) AS min, quantile_cont(CAST((CASE WHEN isnan(fullbathcnt) THEN NULL ELSE fullbathcnt END) AS DOUBLE), 0.25) AS q25, quantile_cont(CAST((CASE WHEN isnan(fullbathcnt) THEN NULL ELSE fullbathcnt END) AS DOUBLE), 0.5) AS q50, quantile_cont(CAST((CASE WHEN isnan(fullbathcnt) THEN NULL ELSE fullbathcnt END) AS DOUBLE), 0.75) AS q75, max(CAST((CASE WHEN isnan(fullbathcnt) THEN NULL ELSE fullbathcnt END) AS DOUBLE)) AS max
FROM property_records
UNION ALL
SELECT 'garagecarcnt' AS "column", CAST(count(CAST((CASE WHEN isnan(garagecarcnt) THEN NULL ELSE garagecarcnt END) AS DOUBLE)) AS BIGINT) AS count, avg(CAST((CASE WHEN isnan(garagecarcnt) THEN NULL ELSE garagecarcnt END) AS DOUBLE)) AS mean, stddev_samp(CAST((CASE WHEN isnan(garagecarcnt) THEN NULL ELSE garagecarcnt END) AS DOUBLE)) AS std,
  min(CAST((CASE WHEN isnan(garagecarcnt) THEN NULL ELSE garagecarcnt END) AS DOUBLE)) AS min, quantile_cont(CAST((CASE WHEN isnan(garagecarcnt) THEN NULL ELSE garagecarcnt END) AS DOUBLE), 0.25) AS q25, quantile_cont(CAST((CASE WHEN isnan(garagecarcnt) THEN NULL ELSE garagecarcnt END) AS DOUBLE), 0.5) AS q50, quantile_cont(CAST((CASE WHEN isnan(garagecarcnt) THEN NULL ELSE garagecarcnt END) AS DOUBLE), 0.75) AS q75, max(CAST((CASE WHEN isnan(garagecarcnt) THEN NULL ELSE garagecarcnt END) AS DOUBLE)) AS max
FROM property_records
UNION ALL
SELECT 'garagetotalsqft' AS "column", CAST(count(CAST((CASE WHEN isnan(garagetotalsqft) THEN NULL ELSE garagetotalsqft END) AS DOUBLE)) AS BIGINT) AS count, avg(CAST((CASE WHEN isnan(garagetotalsqft) THEN NULL ELSE garagetotalsqft END) AS DOUBLE)) AS mean, stddev_samp(CAST((CASE WHEN isnan(garagetotalsqft) THEN NULL ELSE garagetotalsqft END) AS DOUBLE)) AS std,
  min(CAST((CASE WHEN isnan(garagetotalsqft) THEN NULL ELSE garagetotalsqft END) AS DOUBLE)) AS min, quantile_cont(CAST((CASE WHEN isnan(garagetotalsqft) THEN NULL ELSE garagetotalsqft END) AS DOUBLE), 0.25) AS q25, quantile_cont(CAST((CASE WHEN isnan(garagetotalsqft) THEN NULL ELSE garagetotalsqft END) AS DOUBLE), 0.5) AS q50, quantile_cont(CAST((CASE WHEN isnan(garagetotalsqft) THEN NULL ELSE garagetotalsqft END) AS DOUBLE), 0.75) AS q75, max(CAST((CASE WHEN isnan(garagetotalsqft) THEN NULL ELSE garagetotalsqft END) AS DOUBLE)) AS max
FROM property_records
UNION ALL
SELECT 'heatingorsystemtypeid' AS "column", CAST(count(CAST(heatingorsystemtypeid AS DOUBLE)) AS BIGINT) AS count, avg(CAST(heatingorsystemtypeid AS DOUBLE)) AS mean, stddev_samp(CAST(heatingorsystemtypeid AS DOUBLE)) AS std,
  min(CAST(heatingorsystemtypeid AS DOUBLE)) AS min, quantile_cont(CAST(heatingorsystemtypeid AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(heatingorsystemtypeid AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(heatingorsystemtypeid AS DOUBLE), 0.75) AS q75, max(CAST(heatingorsystemtypeid AS DOUBLE)) AS max
FROM property_records
UNION ALL
SELECT 'latitude' AS "column", CAST(count(CAST((CASE WHEN isnan(latitude) THEN NULL ELSE latitude END) AS DOUBLE)) AS BIGINT) AS count, avg(CAST((CASE WHEN isnan(latitude) THEN NULL ELSE latitude END) AS DOUBLE)) AS mean, stddev_samp(CAST((CASE WHEN isnan(latitude) THEN NULL ELSE latitude END) AS DOUBLE)) AS std,
  min(CAST((CASE WHEN isnan(latitude) THEN NULL ELSE latitude END) AS DOUBLE)) AS min, quantile_cont(CAST((CASE WHEN isnan(latitude) THEN NULL ELSE latitude END) AS DOUBLE), 0.25) AS q25, quantile_cont(CAST((CASE WHEN isnan(latitude) THEN NULL ELSE latitude END) AS DOUBLE), 0.5) AS q50, quantile_cont(CAST((CASE WHEN isnan(latitude) THEN NULL ELSE latitude END) AS DOUBLE), 0.75) AS q75, max(CAST((CASE WHEN isnan(latitude) THEN NULL ELSE latitude END) AS DOUBLE)) AS max
FROM property_records
UNION ALL
SELECT 'longitude' AS "column", CAST(count(CAST((CASE WHEN isnan(longitude) THEN NULL ELSE longitude END) AS DOUBLE)) AS BIGINT) AS count, avg(CAST((CASE WHEN isnan(longitude) THEN NULL ELSE longitude END) AS DOUBLE)) AS mean, stddev_samp(CAST((CASE WHEN isnan(longitude) THEN NULL ELSE longitude END) AS DOUBLE)) AS std,
  min(CAST((CASE WHEN isnan(longitude) THEN NULL ELSE longitude END) AS DOUBLE)) AS min, quantile_cont(CAST((CASE WHEN isnan(longitude) THEN NULL ELSE longitude END) AS DOUBLE), 0.25) AS q25, quantile_cont(CAST((CASE WHEN isnan(longitude) THEN NULL ELSE longitude END) AS DOUBLE), 0.5) AS q50, quantile_cont(CAST((CASE WHEN isnan(longitude) THEN NULL ELSE longitude END) AS DOUBLE), 0.75) AS q75, max(CAST((CASE WHEN isnan(longitude) THEN NULL ELSE longitude END) AS DOUBLE)) AS max
FROM property_records
UNION ALL
SELECT 'lotsizesquarefeet' AS "column", CAST(count(CAST((CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END) AS DOUBLE)) AS BIGINT) AS count, avg(CAST((CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END) AS DOUBLE)) AS mean, stddev_samp(CAST((CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END) AS DOUBLE)) AS std,
  min(CAST((CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END) AS DOUBLE)) AS min, quantile_cont(CAST((CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END) AS DOUBLE), 0.25) AS q25, quantile_cont(CAST((CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END) AS DOUBLE), 0.5) AS q50, quantile_cont(CAST((CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END) AS DOUBLE), 0.75) AS q75, max(CAST((CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END) AS DOUBLE)) AS max
FROM property_records
UNION ALL
SELECT 'poolcnt' AS "column", CAST(count(CAST((CASE WHEN isnan(poolcnt) THEN NULL ELSE poolcnt END) AS DOUBLE)) AS BIGINT) AS count, avg(CAST((CASE WHEN isnan(poolcnt) THEN NULL ELSE poolcnt END) AS DOUBLE)) AS mean, stddev_samp(CAST((CASE WHEN isnan(poolcnt) THEN NULL ELSE poolcnt END) AS DOUBLE)) AS std,
  min(CAST((CASE WHEN isnan(poolcnt) THEN NULL ELSE poolcnt END) AS DOUBLE)) AS min, quantile_cont(CAST((CASE WHEN isnan(poolcnt) THEN NULL ELSE poolcnt END) AS DOUBLE), 0.25) AS q25, quantile_cont(CAST((CASE WHEN isnan(poolcnt) THEN NULL ELSE poolcnt END) AS DOUBLE), 0.5) AS q50, quantile_cont(CAST((CASE WHEN isnan(poolcnt) THEN NULL ELSE poolcnt END) AS DOUBLE), 0.75) AS q75, max(CAST((CASE WHEN isnan(poolcnt) THEN NULL ELSE poolcnt END) AS DOUBLE)) AS max
FROM property_records
UNION ALL
SELECT 'poolsizesum' AS "column", CAST(count(CAST((CASE WHEN isnan(poolsizesum) THEN NULL ELSE poolsizesum END) AS DOUBLE)) AS BIGINT) AS count, avg(CAST((CASE WHEN isnan(poolsizesum) THEN NULL ELSE poolsizesum END) AS DOUBLE)) AS mean, stddev_samp(CAST((CASE WHEN isnan(poolsizesum) THEN NULL ELSE poolsizesum END) AS DOUBLE)) AS std,
  min(CAST((CASE WHEN isnan(poolsizesum) THEN NULL ELSE poolsizesum END) AS DOUBLE)) AS min, quantile_cont(CAST((CASE WHEN isnan(poolsizesum) THEN NULL ELSE poolsizesum END) AS DOUBLE), 0.25) AS q25, quantile_cont(CAST((CASE WHEN isnan(poolsizesum) THEN NULL ELSE poolsizesum END) AS DOUBLE), 0.5) AS q50, quantile_cont(CAST((CASE WHEN isnan(poolsizesum) THEN NULL ELSE poolsizesum END) AS DOUBLE), 0.75) AS q75, max(CAST((CASE WHEN isnan(poolsizesum) THEN NULL ELSE poolsizesum END) AS DOUBLE)) AS max
FROM property_records
UNION ALL
SELECT 'propertylandusetypeid' AS "column", CAST(count(CAST(propertylandusetypeid AS DOUBLE)) AS BIGINT) AS count, avg(CAST(propertylandusetypeid AS DOUBLE)) AS mean, stddev_samp(CAST(propertylandusetypeid AS DOUBLE)) AS std,
  min(CAST(propertylandusetypeid AS DOUBLE)) AS min, quantile_cont(CAST(propertylandusetypeid AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(propertylandusetypeid AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(propertylandusetypeid AS DOUBLE), 0.75) AS q75, max(CAST(propertylandusetypeid AS DOUBLE)) AS max
FROM property_records
UNION ALL
SELECT 'rawcensustractandblock' AS "column", CAST(count(CAST((CASE WHEN isnan(rawcensustractandblock) THEN NULL ELSE rawcensustractandblock END) AS DOUBLE)) AS BIGINT) AS count, avg(CAST((CASE WHEN isnan(rawcensustractandblock) THEN NULL ELSE rawcensustractandblock END) AS DOUBLE)) AS mean, stddev_samp(CAST((CASE WHEN isnan(rawcensustractandblock) THEN NULL ELSE rawcensustractandblock END) AS DOUBLE)) AS std,
  min(CAST((CASE WHEN isnan(rawcensustractandblock) THEN NULL ELSE rawcensustractandblock END) AS DOUBLE)) AS min, quantile_cont(CAST((CASE WHEN isnan(rawcensustractandblock) THEN NULL ELSE rawcensustractandblock END) AS DOUBLE), 0.25) AS q25, quantile_cont(CAST((CASE WHEN isnan(rawcensustractandblock) THEN NULL ELSE rawcensustractandblock END) AS DOUBLE), 0.5) AS q50, quantile_cont(CAST((CASE WHEN isnan(rawcensustractandblock) THEN NULL ELSE rawcensustractandblock END) AS DOUBLE), 0.75) AS q75, max(CAST((CASE WHEN isnan(rawcensustractandblock) THEN NULL ELSE rawcensustractandblock END) AS DOUBLE)) AS max
FROM property_records
UNION ALL
SELECT 'regionidcity' AS "column", CAST(count(CAST(regionidcity AS DOUBLE)) AS BIGINT) AS count, avg(CAST(regionidcity AS DOUBLE)) AS mean, stddev_samp(CAST(regionidcity AS DOUBLE)) AS std,
  min(CAST(regionidcity AS DOUBLE)) AS min, quantile_cont(CAST(regionidcity AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(regionidcity AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(regionidcity AS DOUBLE), 0.75) AS q75, max(CAST(regionidcity AS DOUBLE)) AS max
FROM property_records
UNION ALL
SELECT 'regionidneighborhood' AS "column", CAST(count(CAST(regionidneighborhood AS DOUBLE)) AS BIGINT) AS count, avg(CAST(regionidneighborhood AS DOUBLE)) AS mean, stddev_samp(CAST(regionidneighborhood AS DOUBLE)) AS std,
  min(CAST(regionidneighborhood AS DOUBLE)) AS min, quantile_cont(CAST(regionidneighborhood AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(regionidneighborhood AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(regionidneighborhood AS DOUBLE), 0.75) AS q75, max(CAST(regionidneighborhood AS DOUBLE)) AS max
FROM property_records
UNION ALL
SELECT 'regionidzip' AS "column", CAST(count(CAST(regionidzip AS DOUBLE)) AS BIGINT) AS count, avg(CAST(regionidzip AS DOUBLE)) AS mean, stddev_samp(CAST(regionidzip AS DOUBLE)) AS std,
  min(CAST(regionidzip AS DOUBLE)) AS min, quantile_cont(CAST(regionidzip AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(regionidzip AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(regionidzip AS DOUBLE), 0.75) AS q75, max(CAST(regionidzip AS DOUBLE)) AS max
FROM property_records
UNION ALL
SELECT 'roomcnt' AS "column", CAST(count(CAST((CASE WHEN isnan(roomcnt) THEN NULL ELSE roomcnt END) AS DOUBLE)) AS BIGINT) AS count, avg(CAST((CASE WHEN isnan(roomcnt) THEN NULL ELSE roomcnt END) AS DOUBLE)) AS mean, stddev_samp(CAST((CASE WHEN isnan(roomcnt) THEN NULL ELSE roomcnt END) AS DOUBLE)) AS std,
  min(CAST((CASE WHEN isnan(roomcnt) THEN NULL ELSE roomcnt END) AS DOUBLE)) AS min, quantile_cont(CAST((CASE WHEN isnan(roomcnt) THEN NULL ELSE roomcnt END) AS DOUBLE), 0.25) AS q25, quantile_cont(CAST((CASE WHEN isnan(roomcnt) THEN NULL ELSE roomcnt END) AS DOUBLE), 0.5) AS q50, quantile_cont(CAST((CASE WHEN isnan(roomcnt) THEN NULL ELSE roomcnt END) AS DOUBLE), 0.75) AS q75, max(CAST((CASE WHEN isnan(roomcnt) THEN NULL ELSE roomcnt END) AS DOUBLE)) AS max
FROM property_records
UNION ALL
SELECT 'storytypeid' AS "column", CAST(count(CAST(storytypeid AS DOUBLE)) AS BIGINT) AS count, avg(CAST(storytypeid AS DOUBLE)) AS mean, stddev_samp(CAST(storytypeid AS DOUBLE)) AS std,
  min(CAST(storytypeid AS DOUBLE)) AS min, quantile_cont(CAST(storytypeid AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(storytypeid AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(storytypeid AS DOUBLE), 0.75) AS q75, max(CAST(storytypeid AS DOUBLE)) AS max
FROM property_records
UNION ALL
SELECT 'threequarterbathnbr' AS "column", CAST(count(CAST((CASE WHEN isnan(threequarterbathnbr) THEN NULL ELSE threequarterbathnbr END) AS DOUBLE)) AS BIGINT) AS count, avg(CAST((CASE WHEN isnan(threequarterbathnbr) THEN NULL ELSE threequarterbathnbr END) AS DOUBLE)) AS mean, stddev_samp(CAST((CASE WHEN isnan(threequarterbathnbr) THEN NULL ELSE threequarterbathnbr END) AS DOUBLE)) AS std,
  min(CAST((CASE WHEN isnan(threequarterbathnbr) THEN NULL ELSE threequarterbathnbr END) AS DOUBLE)) AS min, quantile_cont(CAST((CASE WHEN isnan(threequarterbathnbr) THEN NULL ELSE threequarterbathnbr END) AS DOUBLE), 0.25) AS q25, quantile_cont(CAST((CASE WHEN isnan(threequarterbathnbr) THEN NULL ELSE threequarterbathnbr END) AS DOUBLE), 0.5) AS q50, quantile_cont(CAST((CASE WHEN isnan(threequarterbathnbr) THEN NULL ELSE threequarterbathnbr END) AS DOUBLE), 0.75) AS q75, max(CAST((CASE WHEN isnan(threequarterbathnbr) THEN NULL ELSE threequarterbathnbr END) AS DOUBLE)) AS max
FROM property_records
UNION ALL
SELECT 'typeconstructiontypeid' AS "column", CAST(count(CAST(typeconstructiontypeid AS DOUBLE)) AS BIGINT) AS count, avg(CAST(typeconstructiontypeid AS DOUBLE)) AS mean, stddev_samp(CAST(typeconstructiontypeid AS DOUBLE)) AS std,
  min(CAST(typeconstructiontypeid AS DOUBLE)) AS min, quantile_cont(CAST(typeconstructiontypeid AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(typeconstructiontypeid AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(typeconstructiontypeid AS DOUBLE), 0.75) AS q75, max(CAST(typeconstructiontypeid AS DOUBLE)) AS max
FROM property_records
UNION ALL
SELECT 'unitcnt' AS "column", CAST(count(CAST((CASE WHEN isnan(unitcnt) THEN NULL ELSE unitcnt END) AS DOUBLE)) AS BIGINT) AS count, avg(CAST((CASE WHEN isnan(unitcnt) THEN NULL ELSE unitcnt END) AS DOUBLE)) AS mean, stddev_samp(CAST((CASE WHEN isnan(unitcnt) THEN NULL ELSE unitcnt END) AS DOUBLE)) AS std,
  min(CAST((CASE WHEN isnan(unitcnt) THEN NULL ELSE unitcnt END) AS DOUBLE)) AS min, quantile_cont(CAST((CASE WHEN isnan(unitcnt) THEN NULL ELSE unitcnt END) AS DOUBLE), 0.25) AS q25, quantile_cont(CAST((CASE WHEN isnan(unitcnt) THEN NULL ELSE unitcnt END) AS DOUBLE), 0.5) AS q50, quantile_cont(CAST((CASE WHEN isnan(unitcnt) THEN NULL ELSE unitcnt END) AS DOUBLE), 0.75) AS q75, max(CAST((CASE WHEN isnan(unitcnt) THEN NULL ELSE unitcnt END) AS DOUBLE)) AS max
FROM property_records
UNION ALL
SELECT 'yardbuildingsqft17' AS "column", CAST(count(CAST((CASE WHEN isnan(yardbuildingsqft17) THEN NULL ELSE yardbuildingsqft17 END) AS DOUBLE)) AS BIGINT) AS count, avg(CAST((CASE WHEN isnan(yardbuildingsqft17) THEN NULL ELSE yardbuildingsqft17 END) AS DOUBLE)) AS mean, stddev_samp(CAST((CASE WHEN isnan(yardbuildingsqft17) THEN NULL ELSE yardbuildingsqft17 END) AS DOUBLE)) AS std,
  min(CAST((CASE WHEN isnan(yardbuildingsqft17) THEN NULL ELSE yardbuildingsqft17 END) AS DOUBLE)) AS min, quantile_cont(CAST((CASE WHEN isnan(yardbuildingsqft17) THEN NULL ELSE yardbuildingsqft17 END) AS DOUBLE), 0.25) AS q25, quantile_cont(CAST((CASE WHEN isnan(yardbuildingsqft17) THEN NULL ELSE yardbuildingsqft17 END) AS DOUBLE), 0.5) AS q50, quantile_cont(CAST((CASE WHEN isnan(yardbuildingsqft17) THEN NULL ELSE yardbuildingsqft17 END) AS DOUBLE), 0.75) AS q75, max(CAST((CASE WHEN isnan(yardbuildingsqft17) THEN NULL ELSE yardbuildingsqft17 END) AS DOUBLE)) AS max
FROM property_records
UNION ALL
SELECT 'yearbuilt' AS "column", CAST(count(CAST(yearbuilt AS DOUBLE)) AS BIGINT) AS count, avg(CAST(yearbuilt AS DOUBLE)) AS mean, stddev_samp(CAST(yearbuilt AS DOUBLE)) AS std,
  min(CAST(yearbuilt AS DOUBLE)) AS min, quantile_cont(CAST(yearbuilt AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(yearbuilt AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(yearbuilt AS DOUBLE), 0.75) AS q75, max(CAST(yearbuilt AS DOUBLE)) AS max
FROM property_records
UNION ALL
SELECT 'numberofstories' AS "column", CAST(count(CAST((CASE WHEN isnan(numberofstories) THEN NULL ELSE numberofstories END) AS DOUBLE)) AS BIGINT) AS count, avg(CAST((CASE WHEN isnan(numberofstories) THEN NULL ELSE numberofstories END) AS DOUBLE)) AS mean, stddev_samp(CAST((CASE WHEN isnan(numberofstories) THEN NULL ELSE numberofstories END) AS DOUBLE)) AS std,
  min(CAST((CASE WHEN isnan(numberofstories) THEN NULL ELSE numberofstories END) AS DOUBLE)) AS min, quantile_cont(CAST((CASE WHEN isnan(numberofstories) THEN NULL ELSE numberofstories END) AS DOUBLE), 0.25) AS q25, quantile_cont(CAST((CASE WHEN isnan(numberofstories) THEN NULL ELSE numberofstories END) AS DOUBLE), 0.5) AS q50, quantile_cont(CAST((CASE WHEN isnan(numberofstories) THEN NULL ELSE numberofstories END) AS DOUBLE), 0.75) AS q75, max(CAST((CASE WHEN isnan(numberofstories) THEN NULL ELSE numberofstories END) AS DOUBLE)) AS max
FROM property_records
UNION ALL
SELECT 'structuretaxvaluedollarcnt' AS "column", CAST(count(CAST((CASE WHEN isnan(structuretaxvaluedollarcnt) THEN NULL ELSE structuretaxvaluedollarcnt END) AS DOUBLE)) AS BIGINT) AS count, avg(CAST((CASE WHEN isnan(structuretaxvaluedollarcnt) THEN NULL ELSE structuretaxvaluedollarcnt END) AS DOUBLE)) AS mean, stddev_samp(CAST((CASE WHEN isnan(structuretaxvaluedollarcnt) THEN NULL ELSE structuretaxvaluedollarcnt END) AS DOUBLE)) AS std,
  min(CAST((CASE WHEN isnan(structuretaxvaluedollarcnt) THEN NULL ELSE structuretaxvaluedollarcnt END) AS DOUBLE)) AS min, quantile_cont(CAST((CASE WHEN isnan(structuretaxvaluedollarcnt) THEN NULL ELSE structuretaxvaluedollarcnt END) AS DOUBLE), 0.25) AS q25, quantile_cont(CAST((CASE WHEN isnan(structuretaxvaluedollarcnt) THEN NULL ELSE structuretaxvaluedollarcnt END) AS DOUBLE), 0.5) AS q50, quantile_cont(CAST((CASE WHEN isnan(structuretaxvaluedollarcnt) THEN NULL ELSE structuretaxvaluedollarcnt END) AS DOUBLE), 0.75) AS q75, max(CAST((CASE WHEN isnan(structuretaxvaluedollarcnt) THEN NULL ELSE structuretaxvaluedollarcnt END) AS DOUBLE)) AS max
FROM property_records
UNION ALL
SELECT 'taxvaluedollarcnt' AS "column", CAST(count(CAST((CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END) AS DOUBLE)) AS BIGINT) AS count, avg(CAST((CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END) AS DOUBLE)) AS mean, stddev_samp(CAST((CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END) AS DOUBLE)) AS std,
  min(CAST((CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END) AS DOUBLE)) AS min, quantile_cont(CAST((CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END) AS DOUBLE), 0.25) AS q25, quantile_cont(CAST((CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END) AS DOUBLE), 0.5) AS q50, quantile_cont(CAST((CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END) AS DOUBLE), 0.75) AS q75, max(CAST((CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END) AS DOUBLE)) AS max
FROM property_records
UNION ALL
SELECT 'assessmentyear' AS "column", CAST(count(CAST(assessmentyear AS DOUBLE)) AS BIGINT) AS count, avg(CAST(assessmentyear AS DOUBLE)) AS mean, stddev_samp(CAST(assessmentyear AS DOUBLE)) AS std,
  min(CAST(assessmentyear AS DOUBLE)) AS min, quantile_cont(CAST(assessmentyear AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(assessmentyear AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(assessmentyear AS DOUBLE), 0.75) AS q75, max(CAST(assessmentyear AS DOUBLE)) AS max
FROM property_records
UNION ALL
SELECT 'landtaxvaluedollarcnt' AS "column", CAST(count(CAST((CASE WHEN isnan(landtaxvaluedollarcnt) THEN NULL ELSE landtaxvaluedollarcnt END) AS DOUBLE)) AS BIGINT) AS count, avg(CAST((CASE WHEN isnan(landtaxvaluedollarcnt) THEN NULL ELSE landtaxvaluedollarcnt END) AS DOUBLE)) AS mean, stddev_samp(CAST((CASE WHEN isnan(landtaxvaluedollarcnt) THEN NULL ELSE landtaxvaluedollarcnt END) AS DOUBLE)) AS std,
  min(CAST((CASE WHEN isnan(landtaxvaluedollarcnt) THEN NULL ELSE landtaxvaluedollarcnt END) AS DOUBLE)) AS min, quantile_cont(CAST((CASE WHEN isnan(landtaxvaluedollarcnt) THEN NULL ELSE landtaxvaluedollarcnt END) AS DOUBLE), 0.25) AS q25, quantile_cont(CAST((CASE WHEN isnan(landtaxvaluedollarcnt) THEN NULL ELSE landtaxvaluedollarcnt END) AS DOUBLE), 0.5) AS q50, quantile_cont(CAST((CASE WHEN isnan(landtaxvaluedollarcnt) THEN NULL ELSE landtaxvaluedollarcnt END) AS DOUBLE), 0.75) AS q75, max(CAST((CASE WHEN isnan(landtaxvaluedollarcnt) THEN NULL ELSE landtaxvaluedollarcnt END) AS DOUBLE)) AS max
FROM property_records
UNION ALL
SELECT 'taxamount' AS "column", CAST(count(CAST((CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END) AS DOUBLE)) AS BIGINT) AS count, avg(CAST((CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END) AS DOUBLE)) AS mean, stddev_samp(CAST((CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END) AS DOUBLE)) AS std,
  min(CAST((CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END) AS DOUBLE)) AS min, quantile_cont(CAST((CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END) AS DOUBLE), 0.25) AS q25, quantile_cont(CAST((CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END) AS DOUBLE), 0.5) AS q50, quantile_cont(CAST((CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END) AS DOUBLE), 0.75) AS q75, max(CAST((CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END) AS DOUBLE)) AS max
FROM property_records
UNION ALL
SELECT 'taxdelinquencyyear' AS "column", CAST(count(CAST(taxdelinquencyyear AS DOUBLE)) AS BIGINT) AS count, avg(CAST(taxdelinquencyyear AS DOUBLE)) AS mean, stddev_samp(CAST(taxdelinquencyyear AS DOUBLE)) AS std,
  min(CAST(taxdelinquencyyear AS DOUBLE)) AS min, quantile_cont(CAST(taxdelinquencyyear AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(taxdelinquencyyear AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(taxdelinquencyyear AS DOUBLE), 0.75) AS q75, max(CAST(taxdelinquencyyear AS DOUBLE)) AS max
FROM property_records
UNION ALL
SELECT 'censustractandblock' AS "column", CAST(count(CAST((CASE WHEN isnan(censustractandblock) THEN NULL ELSE censustractandblock END) AS DOUBLE)) AS BIGINT) AS count, avg(CAST((CASE WHEN isnan(censustractandblock) THEN NULL ELSE censustractandblock END) AS DOUBLE)) AS mean, stddev_samp(CAST((CASE WHEN isnan(censustractandblock) THEN NULL ELSE censustractandblock END) AS DOUBLE)) AS std,
  min(CAST((CASE WHEN isnan(censustractandblock) THEN NULL ELSE censustractandblock END) AS DOUBLE)) AS min, quantile_cont(CAST((CASE WHEN isnan(censustractandblock) THEN NULL ELSE censustractandblock END) AS DOUBLE), 0.25) AS q25, quantile_cont(CAST((CASE WHEN isnan(censustractandblock) THEN NULL ELSE censustractandblock END) AS DOUBLE), 0.5) AS q50, quantile_cont(CAST((CASE WHEN isnan(censustractandblock) THEN NULL ELSE censustractandblock END) AS DOUBLE), 0.75) AS q75, max(CAST((CASE WHEN isnan(censustractandblock) THEN NULL ELSE censustractandblock END) AS DOUBLE)) AS max
FROM property_records
