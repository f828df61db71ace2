-- Every problem of every property record.
WITH r AS (SELECT * FROM property_records),
numbered AS (
  SELECT id, min(id) OVER (PARTITION BY
    parcelid, fips, regionidcounty, airconditioningtypeid, architecturalstyletypeid, basementsqft,
    bathroomcnt, bedroomcnt, buildingclasstypeid, buildingqualitytypeid, calculatedbathnbr, decktypeid,
    calculatedfinishedsquarefeet, finishedsquarefeet12, finishedsquarefeet15, finishedsquarefeet50,
    fireplacecnt, fullbathcnt, garagecarcnt, garagetotalsqft, hashottuborspa, heatingorsystemtypeid, latitude,
    longitude, lotsizesquarefeet, poolcnt, poolsizesum, propertycountylandusecode, propertylandusetypeid,
    propertyzoningdesc, rawcensustractandblock, regionidcity, regionidneighborhood, regionidzip, roomcnt,
    storytypeid, threequarterbathnbr, typeconstructiontypeid, unitcnt, yardbuildingsqft17, yearbuilt,
    numberofstories, fireplaceflag, structuretaxvaluedollarcnt, taxvaluedollarcnt, assessmentyear,
    landtaxvaluedollarcnt, taxamount, taxdelinquencyflag, taxdelinquencyyear, censustractandblock) AS first_id
  FROM r
)
SELECT id, 'latitude' AS "column", 'missing' AS problem FROM r WHERE latitude IS NULL OR isnan(latitude)
UNION ALL
SELECT id, 'longitude', 'missing' FROM r WHERE longitude IS NULL OR isnan(longitude)
UNION ALL
SELECT id, 'fips', 'missing' FROM r WHERE fips IS NULL
UNION ALL
SELECT id, 'fips', 'unknown code' FROM r WHERE fips NOT IN (6037, 6059, 6111)
UNION ALL
SELECT id, 'airconditioningtypeid', 'unknown code' FROM r WHERE airconditioningtypeid IS NOT NULL AND airconditioningtypeid NOT IN (SELECT airconditioningtypeid FROM airconditioningtype)
UNION ALL
SELECT id, 'architecturalstyletypeid', 'unknown code' FROM r WHERE architecturalstyletypeid IS NOT NULL AND architecturalstyletypeid NOT IN (SELECT architecturalstyletypeid FROM architecturalstyletype)
UNION ALL
SELECT id, 'buildingclasstypeid', 'unknown code' FROM r WHERE buildingclasstypeid IS NOT NULL AND buildingclasstypeid NOT IN (SELECT buildingclasstypeid FROM buildingclasstype)
UNION ALL
SELECT id, 'heatingorsystemtypeid', 'unknown code' FROM r WHERE heatingorsystemtypeid IS NOT NULL AND heatingorsystemtypeid NOT IN (SELECT heatingorsystemtypeid FROM heatingorsystemtype)
UNION ALL
SELECT id, 'propertylandusetypeid', 'unknown code' FROM r WHERE propertylandusetypeid IS NOT NULL AND propertylandusetypeid NOT IN (SELECT propertylandusetypeid FROM propertylandusetype)
UNION ALL
SELECT id, 'storytypeid', 'unknown code' FROM r WHERE storytypeid IS NOT NULL AND storytypeid NOT IN (SELECT storytypeid FROM storytype)
UNION ALL
SELECT id, 'typeconstructiontypeid', 'unknown code' FROM r WHERE typeconstructiontypeid IS NOT NULL AND typeconstructiontypeid NOT IN (SELECT typeconstructiontypeid FROM typeconstructiontype)
UNION ALL
SELECT id, 'yearbuilt', 'out of range' FROM r WHERE yearbuilt > 2022
UNION ALL
SELECT id, 'calculatedfinishedsquarefeet', 'out of range' FROM r WHERE calculatedfinishedsquarefeet <= 0
UNION ALL
SELECT id, 'taxvaluedollarcnt', 'out of range' FROM r WHERE taxvaluedollarcnt <= 0
UNION ALL
SELECT id, 'bedroomcnt', 'no rooms' FROM r WHERE NOT coalesce(bedroomcnt > 0 AND NOT isnan(bedroomcnt), false)
  AND NOT coalesce(bathroomcnt > 0 AND NOT isnan(bathroomcnt), false)
UNION ALL
SELECT id, 'id', 'repeated' FROM numbered WHERE id > first_id
