-- Property records filling at least 75% of the columns kept by the 64% column test.
WITH flags AS (
SELECT id, CAST(NOT (id IS NULL) AS INTEGER) AS "id", CAST(NOT (parcelid IS NULL) AS INTEGER) AS "parcelid", CAST(NOT (fips IS NULL) AS INTEGER) AS "fips", CAST(NOT (regionidcounty IS NULL) AS INTEGER) AS "regionidcounty", CAST(NOT (airconditioningtypeid IS NULL) AS INTEGER) AS "airconditioningtypeid", CAST(NOT (architecturalstyletypeid IS NULL) AS INTEGER) AS "architecturalstyletypeid", CAST(NOT (basementsqft IS NULL OR isnan(basementsqft)) AS INTEGER) AS "basementsqft", CAST(NOT (bathroomcnt IS NULL OR isnan(bathroomcnt)) AS INTEGER) AS "bathroomcnt", CAST(NOT (bedroomcnt IS NULL OR isnan(bedroomcnt)) AS INTEGER) AS "bedroomcnt", CAST(NOT (buildingclasstypeid IS NULL) AS INTEGER) AS "buildingclasstypeid", CAST(NOT (buildingqualitytypeid IS NULL) AS INTEGER) AS "buildingqualitytypeid", CAST(NOT (calculatedbathnbr IS NULL OR isnan(calculatedbathnbr)) AS INTEGER) AS "calculatedbathnbr", CAST(NOT (decktypeid IS NULL) AS INTEGER) AS "decktypeid", CAST(NOT (calculatedfinishedsquarefeet IS NULL OR isnan(calculatedfinishedsquarefeet)) AS INTEGER) AS "calculatedfinishedsquarefeet", CAST(NOT (finishedsquarefeet12 IS NULL OR isnan(finishedsquarefeet12)) AS INTEGER) AS "finishedsquarefeet12", CAST(NOT (finishedsquarefeet15 IS NULL OR isnan(finishedsquarefeet15)) AS INTEGER) AS "finishedsquarefeet15", CAST(NOT (finishedsquarefeet50 IS NULL OR isnan(finishedsquarefeet50)) AS INTEGER) AS "finishedsquarefeet50", CAST(NOT (fireplacecnt IS NULL OR isnan(fireplacecnt)) AS INTEGER) AS "fireplacecnt", CAST(NOT (fullbathcnt IS NULL OR isnan(fullbathcnt)) AS INTEGER) AS "fullbathcnt", CAST(NOT (garagecarcnt IS NULL OR isnan(garagecarcnt)) AS INTEGER) AS "garagecarcnt", CAST(NOT (garagetotalsqft IS NULL OR isnan(garagetotalsqft)) AS INTEGER) AS "garagetotalsqft", CAST(NOT (hashottuborspa IS NULL) AS INTEGER) AS "hashottuborspa", CAST(NOT (heatingorsystemtypeid IS NULL) AS INTEGER) AS "heatingorsystemtypeid", CAST(NOT (latitude IS NULL OR isnan(latitude)) AS INTEGER) AS "latitude", CAST(NOT (longitude IS NULL OR isnan(longitude)) AS INTEGER) AS "longitude", CAST(NOT (lotsizesquarefeet IS NULL OR isnan(lotsizesquarefeet)) AS INTEGER) AS "lotsizesquarefeet", CAST(NOT (poolcnt IS NULL OR isnan(poolcnt)) AS INTEGER) AS "poolcnt", CAST(NOT (poolsizesum IS NULL OR isnan(poolsizesum)) AS INTEGER) AS "poolsizesum", CAST(NOT (propertycountylandusecode IS NULL) AS INTEGER) AS "propertycountylandusecode", CAST(NOT (propertylandusetypeid IS NULL) AS INTEGER) AS "propertylandusetypeid", CAST(NOT (propertyzoningdesc IS NULL) AS INTEGER) AS "propertyzoningdesc", CAST(NOT (rawcensustractandblock IS NULL OR isnan(rawcensustractandblock)) AS INTEGER) AS "rawcensustractandblock", CAST(NOT (regionidcity IS NULL) AS INTEGER) AS "regionidcity", CAST(NOT (regionidneighborhood IS NULL) AS INTEGER) AS "regionidneighborhood", CAST(NOT (regionidzip IS NULL) AS INTEGER) AS "regionidzip", CAST(NOT (roomcnt IS NULL OR isnan(roomcnt)) AS INTEGER) AS "roomcnt", CAST(NOT (storytypeid IS NULL) AS INTEGER) AS "storytypeid", CAST(NOT (threequarterbathnbr IS NULL OR isnan(threequarterbathnbr)) AS INTEGER) AS "threequarterbathnbr", CAST(NOT (typeconstructiontypeid IS NULL) AS INTEGER) AS "typeconstructiontypeid", CAST(NOT (unitcnt IS NULL OR isnan(unitcnt)) AS INTEGER) AS "unitcnt", CAST(NOT (yardbuildingsqft17 IS NULL OR isnan(yardbuildingsqft17)) AS INTEGER) AS "yardbuildingsqft17", CAST(NOT (yearbuilt IS NULL) AS INTEGER) AS "yearbuilt", CAST(NOT (numberofstories IS NULL OR isnan(numberofstories)) AS INTEGER) AS "numberofstories", CAST(NOT (fireplaceflag IS NULL) AS INTEGER) AS "fireplaceflag", CAST(NOT (structuretaxvaluedollarcnt IS NULL OR isnan(structuretaxvaluedollarcnt)) AS INTEGER) AS "structuretaxvaluedollarcnt", CAST(NOT (taxvaluedollarcnt IS NULL OR isnan(taxvaluedollarcnt)) AS INTEGER) AS "taxvaluedollarcnt", CAST(NOT (assessmentyear IS NULL) AS INTEGER) AS "assessmentyear", CAST(NOT (landtaxvaluedollarcnt IS NULL OR isnan(landtaxvaluedollarcnt)) AS INTEGER) AS "landtaxvaluedollarcnt", CAST(NOT (taxamount IS NULL OR isnan(taxamount)) AS INTEGER) AS "taxamount", CAST(NOT (taxdelinquencyflag IS NULL) AS INTEGER) AS "taxdelinquencyflag", CAST(NOT (taxdelinquencyyear IS NULL) AS INTEGER) AS "taxdelinquencyyear", CAST(NOT (censustractandblock IS NULL OR isnan(censustractandblock)) AS INTEGER) AS "censustractandblock" FROM property_records
),
long AS (
UNPIVOT flags ON COLUMNS(* EXCLUDE (id)) INTO NAME col VALUE ok
),
col_counts AS (
SELECT col, sum(ok) AS non_null FROM long GROUP BY col
),
n_rows AS (SELECT count(*) AS n FROM property_records),
kept AS (
SELECT col FROM col_counts, n_rows WHERE non_null >= round_even(0.64 * n, 0)
),
row_threshold AS (SELECT round_even(0.75 * count(*), 0) AS t FROM kept),
kept_rows AS (
SELECT l.id FROM long l JOIN kept k ON l.col = k.col
GROUP BY l.id HAVING sum(l.ok) >= (SELECT t FROM row_threshold)
)
SELECT id, parcelid, fips, regionidcounty, airconditioningtypeid, architecturalstyletypeid, basementsqft, bathroomcnt, bedroomcnt, buildingclasstypeid, buildingqualitytypeid, calculatedbathnbr, decktypeid, calculatedfinishedsquarefeet, finishedsquarefeet12, finishedsquarefeet15, finishedsquarefeet50, fireplacecnt, fullbathcnt, garagecarcnt, garagetotalsqft, hashottuborspa, heatingorsystemtypeid, latitude, longitude, lotsizesquarefeet, poolcnt, poolsizesum, propertycountylandusecode, propertylandusetypeid, propertyzoningdesc, rawcensustractandblock, regionidcity, regionidneighborhood, regionidzip, roomcnt, storytypeid, threequarterbathnbr, typeconstructiontypeid, unitcnt, yardbuildingsqft17, yearbuilt, numberofstories, fireplaceflag, structuretaxvaluedollarcnt, taxvaluedollarcnt, assessmentyear, landtaxvaluedollarcnt, taxamount, taxdelinquencyflag, taxdelinquencyyear, censustractandblock FROM property_records WHERE id IN (SELECT id FROM kept_rows)
