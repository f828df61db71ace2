-- One-way ANOVA across counties of absolute and signed error (statistic and degrees of freedom).
WITH latest AS (
    SELECT parcelid, max(transactiondate) AS last_date
    FROM predictions
    WHERE transactiondate IS NOT NULL
    GROUP BY parcelid
)
,
acquired AS (
SELECT row_number() OVER () AS __rid, p.*, s.logerror,
       ac.airconditioningdesc AS aircon,
       ar.architecturalstyledesc AS architecture,
       bc.buildingclassdesc AS building_class,
       ht.heatingorsystemdesc AS heating,
       lu.propertylandusedesc AS landuse,
       st.storydesc AS story,
       ct.typeconstructiondesc AS construct_type
FROM property_records p
JOIN latest l ON l.parcelid = p.parcelid
JOIN predictions s ON s.parcelid = l.parcelid AND s.transactiondate = l.last_date
LEFT JOIN propertylandusetype lu ON lu.propertylandusetypeid = p.propertylandusetypeid
LEFT JOIN airconditioningtype ac ON ac.airconditioningtypeid = p.airconditioningtypeid
LEFT JOIN architecturalstyletype ar ON ar.architecturalstyletypeid = p.architecturalstyletypeid
LEFT JOIN buildingclasstype bc ON bc.buildingclasstypeid = p.buildingclasstypeid
LEFT JOIN heatingorsystemtype ht ON ht.heatingorsystemtypeid = p.heatingorsystemtypeid
LEFT JOIN storytype st ON st.storytypeid = p.storytypeid
LEFT JOIN typeconstructiontype ct ON ct.typeconstructiontypeid = p.typeconstructiontypeid
WHERE lu.propertylandusedesc IN ('Single Family Residential', 'Inferred Single Family Residential')
  AND s.transactiondate >= DATE '2017-01-01' AND s.transactiondate < DATE '2018-01-01'
),
filled AS (
SELECT __rid, id, parcelid, fips, regionidcounty, airconditioningtypeid, architecturalstyletypeid, CASE WHEN (basementsqft IS NULL OR isnan(basementsqft)) THEN 0 ELSE basementsqft END AS basementsqft, bathroomcnt, bedroomcnt, buildingclasstypeid, buildingqualitytypeid, calculatedbathnbr, decktypeid, calculatedfinishedsquarefeet, finishedsquarefeet12, finishedsquarefeet15, finishedsquarefeet50, fireplacecnt, fullbathcnt, CASE WHEN (garagecarcnt IS NULL OR isnan(garagecarcnt)) THEN 0 ELSE garagecarcnt END AS garagecarcnt, CASE WHEN (garagetotalsqft IS NULL OR isnan(garagetotalsqft)) THEN 0 ELSE garagetotalsqft END AS garagetotalsqft, hashottuborspa, heatingorsystemtypeid, latitude, longitude, lotsizesquarefeet, CASE WHEN (poolcnt IS NULL OR isnan(poolcnt)) THEN 0 ELSE poolcnt END AS poolcnt, poolsizesum, propertycountylandusecode, propertylandusetypeid, propertyzoningdesc, rawcensustractandblock, regionidcity, regionidneighborhood, regionidzip, roomcnt, storytypeid, threequarterbathnbr, typeconstructiontypeid, CASE WHEN (unitcnt IS NULL OR isnan(unitcnt)) THEN 1 ELSE unitcnt END AS unitcnt, yardbuildingsqft17, yearbuilt, numberofstories, fireplaceflag, structuretaxvaluedollarcnt, taxvaluedollarcnt, assessmentyear, landtaxvaluedollarcnt, taxamount, taxdelinquencyflag, taxdelinquencyyear, censustractandblock, logerror, CASE WHEN (aircon IS NULL) THEN 'None' ELSE aircon END AS aircon, architecture, building_class, CASE WHEN (heating IS NULL) THEN 'None' ELSE heating END AS heating, landuse, story, construct_type
FROM acquired
),
flags AS (
SELECT __rid, CAST(NOT (id IS NULL) AS INTEGER) AS "id", CAST(NOT (parcelid IS NULL) AS INTEGER) AS "parcelid", CAST(NOT (fips IS NULL) AS INTEGER) AS "fips", CAST(NOT (regionidcounty IS NULL) AS INTEGER) AS "regionidcounty", CAST(NOT (airconditioningtypeid IS NULL) AS INTEGER) AS "airconditioningtypeid", CAST(NOT (architecturalstyletypeid IS NULL) AS INTEGER) AS "architecturalstyletypeid", CAST(NOT (basementsqft IS NULL OR isnan(basementsqft)) AS INTEGER) AS "basementsqft", CAST(NOT (bathroomcnt IS NULL OR isnan(bathroomcnt)) AS INTEGER) AS "bathroomcnt", CAST(NOT (bedroomcnt IS NULL OR isnan(bedroomcnt)) AS INTEGER) AS "bedroomcnt", CAST(NOT (buildingclasstypeid IS NULL) AS INTEGER) AS "buildingclasstypeid", CAST(NOT (buildingqualitytypeid IS NULL) AS INTEGER) AS "buildingqualitytypeid", CAST(NOT (calculatedbathnbr IS NULL OR isnan(calculatedbathnbr)) AS INTEGER) AS "calculatedbathnbr", CAST(NOT (decktypeid IS NULL) AS INTEGER) AS "decktypeid", CAST(NOT (calculatedfinishedsquarefeet IS NULL OR isnan(calculatedfinishedsquarefeet)) AS INTEGER) AS "calculatedfinishedsquarefeet", CAST(NOT (finishedsquarefeet12 IS NULL OR isnan(finishedsquarefeet12)) AS INTEGER) AS "finishedsquarefeet12", CAST(NOT (finishedsquarefeet15 IS NULL OR isnan(finishedsquarefeet15)) AS INTEGER) AS "finishedsquarefeet15", CAST(NOT (finishedsquarefeet50 IS NULL OR isnan(finishedsquarefeet50)) AS INTEGER) AS "finishedsquarefeet50", CAST(NOT (fireplacecnt IS NULL OR isnan(fireplacecnt)) AS INTEGER) AS "fireplacecnt", CAST(NOT (fullbathcnt IS NULL OR isnan(fullbathcnt)) AS INTEGER) AS "fullbathcnt", CAST(NOT (garagecarcnt IS NULL OR isnan(garagecarcnt)) AS INTEGER) AS "garagecarcnt", CAST(NOT (garagetotalsqft IS NULL OR isnan(garagetotalsqft)) AS INTEGER) AS "garagetotalsqft", CAST(NOT (hashottuborspa IS NULL) AS INTEGER) AS "hashottuborspa", CAST(NOT (heatingorsystemtypeid IS NULL) AS INTEGER) AS "heatingorsystemtypeid", CAST(NOT (latitude IS NULL OR isnan(latitude)) AS INTEGER) AS "latitude", CAST(NOT (longitude IS NULL OR isnan(longitude)) AS INTEGER) AS "longitude", CAST(NOT (lotsizesquarefeet IS NULL OR isnan(lotsizesquarefeet)) AS INTEGER) AS "lotsizesquarefeet", CAST(NOT (poolcnt IS NULL OR isnan(poolcnt)) AS INTEGER) AS "poolcnt", CAST(NOT (poolsizesum IS NULL OR isnan(poolsizesum)) AS INTEGER) AS "poolsizesum", CAST(NOT (propertycountylandusecode IS NULL) AS INTEGER) AS "propertycountylandusecode", CAST(NOT (propertylandusetypeid IS NULL) AS INTEGER) AS "propertylandusetypeid", CAST(NOT (propertyzoningdesc IS NULL) AS INTEGER) AS "propertyzoningdesc", CAST(NOT (rawcensustractandblock IS NULL OR isnan(rawcensustractandblock)) AS INTEGER) AS "rawcensustractandblock", CAST(NOT (regionidcity IS NULL) AS INTEGER) AS "regionidcity", CAST(NOT (regionidneighborhood IS NULL) AS INTEGER) AS "regionidneighborhood", CAST(NOT (regionidzip IS NULL) AS INTEGER) AS "regionidzip", CAST(NOT (roomcnt IS NULL OR isnan(roomcnt)) AS INTEGER) AS "roomcnt", CAST(NOT (storytypeid IS NULL) AS INTEGER) AS "storytypeid", CAST(NOT (threequarterbathnbr IS NULL OR isnan(threequarterbathnbr)) AS INTEGER) AS "threequarterbathnbr", CAST(NOT (typeconstructiontypeid IS NULL) AS INTEGER) AS "typeconstructiontypeid", CAST(NOT (unitcnt IS NULL OR isnan(unitcnt)) AS INTEGER) AS "unitcnt", CAST(NOT (yardbuildingsqft17 IS NULL OR isnan(yardbuildingsqft17)) AS INTEGER) AS "yardbuildingsqft17", CAST(NOT (yearbuilt IS NULL) AS INTEGER) AS "yearbuilt", CAST(NOT (numberofstories IS NULL OR isnan(numberofstories)) AS INTEGER) AS "numberofstories", CAST(NOT (fireplaceflag IS NULL) AS INTEGER) AS "fireplaceflag", CAST(NOT (structuretaxvaluedollarcnt IS NULL OR isnan(structuretaxvaluedollarcnt)) AS INTEGER) AS "structuretaxvaluedollarcnt", CAST(NOT (taxvaluedollarcnt IS NULL OR isnan(taxvaluedollarcnt)) AS INTEGER) AS "taxvaluedollarcnt", CAST(NOT (assessmentyear IS NULL) AS INTEGER) AS "assessmentyear", CAST(NOT (landtaxvaluedollarcnt IS NULL OR isnan(landtaxvaluedollarcnt)) AS INTEGER) AS "landtaxvaluedollarcnt", CAST(NOT (taxamount IS NULL OR isnan(taxamount)) AS INTEGER) AS "taxamount", CAST(NOT (taxdelinquencyflag IS NULL) AS INTEGER) AS "taxdelinquencyflag", CAST(NOT (taxdelinquencyyear IS NULL) AS INTEGER) AS "taxdelinquencyyear", CAST(NOT (censustractandblock IS NULL OR isnan(censustractandblock)) AS INTEGER) AS "censustractandblock", CAST(NOT (logerror IS NULL OR isnan(logerror)) AS INTEGER) AS "logerror", CAST(NOT (aircon IS NULL) AS INTEGER) AS "aircon", CAST(NOT (architecture IS NULL) AS INTEGER) AS "architecture", CAST(NOT (building_class IS NULL) AS INTEGER) AS "building_class", CAST(NOT (heating IS NULL) AS INTEGER) AS "heating", CAST(NOT (landuse IS NULL) AS INTEGER) AS "landuse", CAST(NOT (story IS NULL) AS INTEGER) AS "story", CAST(NOT (construct_type IS NULL) AS INTEGER) AS "construct_type" FROM filled
),
long AS (
UNPIVOT flags ON COLUMNS(* EXCLUDE (__rid)) INTO NAME col VALUE ok
),
col_counts AS (
SELECT col, sum(ok) AS non_null FROM long GROUP BY col
),
n_rows AS (SELECT count(*) AS n FROM filled),
kept AS (
SELECT col FROM col_counts, n_rows WHERE non_null >= round_even(0.64 * n, 0)
),
row_threshold AS (SELECT round_even(0.75 * count(*), 0) AS t FROM kept),
kept_rows AS (
SELECT l.__rid FROM long l JOIN kept k ON l.col = k.col
GROUP BY l.__rid HAVING sum(l.ok) >= (SELECT t FROM row_threshold)
),
handled AS (SELECT * FROM filled WHERE __rid IN (SELECT __rid FROM kept_rows)),
base AS (
SELECT __rid, 2022 - yearbuilt AS age, fips, bedroomcnt AS bedrooms, bathroomcnt AS bathrooms,
  calculatedfinishedsquarefeet AS area, taxvaluedollarcnt AS home_value, taxamount AS tax_amount,
  structuretaxvaluedollarcnt, lotsizesquarefeet, logerror, regionidzip
FROM handled
WHERE coalesce(bedroomcnt > 0 AND NOT isnan(bedroomcnt), false) OR coalesce(bathroomcnt > 0 AND NOT isnan(bathroomcnt), false)
),
aq AS (SELECT quantile_cont(CASE WHEN isnan(area) THEN NULL ELSE area END, 0.25) AS q1,
              quantile_cont(CASE WHEN isnan(area) THEN NULL ELSE area END, 0.75) AS q3,
              max(CASE WHEN isnan(area) THEN NULL ELSE area END) AS mx FROM base),
eng AS (
SELECT b.*,
  CASE fips WHEN 6037 THEN 'LA County' WHEN 6059 THEN 'Orange County' WHEN 6111 THEN 'Ventura County' END AS county,
  CASE WHEN NOT isnan(area) AND area > 0 AND area <= q1 THEN 'small'
       WHEN NOT isnan(area) AND area > q1 AND area <= q3 THEN 'medium'
       WHEN NOT isnan(area) AND area > q3 AND area <= mx THEN 'large' END AS home_size,
  abs(CASE WHEN isnan(logerror) THEN NULL ELSE logerror END) AS abs_error,
  CASE WHEN logerror >= 0 AND NOT isnan(logerror) THEN 'positive' ELSE 'negative' END AS sign
FROM base b CROSS JOIN aq
),
per AS (
SELECT 'abs_error' AS measure, county, count(*) AS ng, avg(abs_error) AS mg, var_pop(abs_error) AS vg
FROM eng WHERE county IS NOT NULL AND abs_error IS NOT NULL AND NOT isnan(abs_error) GROUP BY county
UNION ALL
SELECT 'logerror' AS measure, county, count(*) AS ng, avg(logerror) AS mg, var_pop(logerror) AS vg
FROM eng WHERE county IS NOT NULL AND logerror IS NOT NULL AND NOT isnan(logerror) GROUP BY county
),
tot AS (SELECT measure, count(*) AS k, sum(ng) AS n, sum(ng * mg) / sum(ng) AS grand FROM per GROUP BY measure),
s AS (
SELECT p.measure, t.k, t.n, sum(p.ng * (p.mg - t.grand) * (p.mg - t.grand)) AS ssb, sum(p.ng * p.vg) AS ssw
FROM per p JOIN tot t ON t.measure = p.measure GROUP BY p.measure, t.k, t.n
)
SELECT measure, CAST(k AS INTEGER) AS groups, CAST(n AS BIGINT) AS n,
  CASE WHEN k >= 2 AND n > k AND ssw > 0 THEN (ssb / (k - 1)) / (ssw / (n - k)) END AS f,
  CAST(k - 1 AS INTEGER) AS df_between, CAST(n - k AS BIGINT) AS df_within
FROM s
