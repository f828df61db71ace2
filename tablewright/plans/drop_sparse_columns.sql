-- Per property column: filled count, the 64% threshold and whether the column is kept.
WITH counts AS (
SELECT count(*) FILTER (WHERE NOT (id IS NULL)) AS "id", count(*) FILTER (WHERE NOT (parcelid IS NULL)) AS "parcelid", count(*) FILTER (WHERE NOT (fips IS NULL)) AS "fips", count(*) FILTER (WHERE NOT (regionidcounty IS NULL)) AS "regionidcounty", count(*) FILTER (WHERE NOT (airconditioningtypeid IS NULL)) AS "airconditioningtypeid", count(*) FILTER (WHERE NOT (architecturalstyletypeid IS NULL)) AS "architecturalstyletypeid", count(*) FILTER (WHERE NOT (basementsqft IS NULL OR isnan(basementsqft))) AS "basementsqft", count(*) FILTER (WHERE NOT (bathroomcnt IS NULL OR isnan(bathroomcnt))) AS "bathroomcnt", count(*) FILTER (WHERE NOT (bedroomcnt IS NULL OR isnan(bedroomcnt))) AS "bedroomcnt", count(*) FILTER (WHERE NOT (buildingclasstypeid IS NULL)) AS "buildingclasstypeid", count(*) FILTER (WHERE NOT (buildingqualitytypeid IS NULL)) AS "buildingqualitytypeid", count(*) FILTER (WHERE NOT (calculatedbathnbr IS NULL OR isnan(calculatedbathnbr))) AS "calculatedbathnbr", count(*) FILTER (WHERE NOT (decktypeid IS NULL)) AS "decktypeid", count(*) FILTER (WHERE NOT (calculatedfinishedsquarefeet IS NULL OR isnan(calculatedfinishedsquarefeet))) AS "calculatedfinishedsquarefeet", count(*) FILTER (WHERE NOT (finishedsquarefeet12 IS NULL OR isnan(finishedsquarefeet12))) AS "finishedsquarefeet12", count(*) FILTER (WHERE NOT (finishedsquarefeet15 IS NULL OR isnan(finishedsquarefeet15))) AS "finishedsquarefeet15", count(*) FILTER (WHERE NOT (finishedsquarefeet50 IS NULL OR isnan(finishedsquarefeet50))) AS "finishedsquarefeet50", count(*) FILTER (WHERE NOT (fireplacecnt IS NULL OR isnan(fireplacecnt))) AS "fireplacecnt", count(*) FILTER (WHERE NOT (fullbathcnt IS NULL OR isnan(fullbathcnt))) AS "fullbathcnt", count(*) FILTER (WHERE NOT (garagecarcnt IS NULL OR isnan(garagecarcnt))) AS "garagecarcnt", count(*) FILTER (WHERE NOT (garagetotalsqft IS NULL OR isnan(garagetotalsqft))) AS "garagetotalsqft", count(*) FILTER (WHERE NOT (hashottuborspa IS NULL)) AS "hashottuborspa", count(*) FILTER (WHERE NOT (heatingorsystemtypeid IS NULL)) AS "heatingorsystemtypeid", count(*) FILTER (WHERE NOT (latitude IS NULL OR isnan(latitude))) AS "latitude", count(*) FILTER (WHERE NOT (longitude IS NULL OR isnan(longitude))) AS "longitude", count(*) FILTER (WHERE NOT (lotsizesquarefeet IS NULL OR isnan(lotsizesquarefeet))) AS "lotsizesquarefeet", count(*) FILTER (WHERE NOT (poolcnt IS NULL OR isnan(poolcnt))) AS "poolcnt", count(*) FILTER (WHERE NOT (poolsizesum IS NULL OR isnan(poolsizesum))) AS "poolsizesum", count(*) FILTER (WHERE NOT (propertycountylandusecode IS NULL)) AS "propertycountylandusecode", count(*) FILTER (WHERE NOT (propertylandusetypeid IS NULL)) AS "propertylandusetypeid", count(*) FILTER (WHERE NOT (propertyzoningdesc IS NULL)) AS "propertyzoningdesc", count(*) FILTER (WHERE NOT (rawcensustractandblock IS NULL OR isnan(rawcensustractandblock))) AS "rawcensustractandblock", count(*) FILTER (WHERE NOT (regionidcity IS NULL)) AS "regionidcity", count(*) FILTER (WHERE NOT (regionidneighborhood IS NULL)) AS "regionidneighborhood", count(*) FILTER (WHERE NOT (regionidzip IS NULL)) AS "regionidzip", count(*) FILTER (WHERE NOT (roomcnt IS NULL OR isnan(roomcnt))) AS "roomcnt", count(*) FILTER (WHERE NOT (storytypeid IS NULL)) AS "storytypeid", count(*) FILTER (WHERE NOT (threequarterbathnbr IS NULL OR isnan(threequarterbathnbr))) AS "threequarterbathnbr", count(*) FILTER (WHERE NOT (typeconstructiontypeid IS NULL)) AS "typeconstructiontypeid", count(*) FILTER (WHERE NOT (unitcnt IS NULL OR isnan(unitcnt))) AS "unitcnt", count(*) FILTER (WHERE NOT (yardbuildingsqft17 IS NULL OR isnan(yardbuildingsqft17))) AS "yardbuildingsqft17", count(*) FILTER (WHERE NOT (yearbuilt IS NULL)) AS "yearbuilt", count(*) FILTER (WHERE NOT (numberofstories IS NULL OR isnan(numberofstories))) AS "numberofstories", count(*) FILTER (WHERE NOT (fireplaceflag IS NULL)) AS "fireplaceflag", count(*) FILTER (WHERE NOT (structuretaxvaluedollarcnt IS NULL OR isnan(structuretaxvaluedollarcnt))) AS "structuretaxvaluedollarcnt", count(*) FILTER (WHERE NOT (taxvaluedollarcnt IS NULL OR isnan(taxvaluedollarcnt))) AS "taxvaluedollarcnt", count(*) FILTER (WHERE NOT (assessmentyear IS NULL)) AS "assessmentyear", count(*) FILTER (WHERE NOT (landtaxvaluedollarcnt IS NULL OR isnan(landtaxvaluedollarcnt))) AS "landtaxvaluedollarcnt", count(*) FILTER (WHERE NOT (taxamount IS NULL OR isnan(taxamount))) AS "taxamount", count(*) FILTER (WHERE NOT (taxdelinquencyflag IS NULL)) AS "taxdelinquencyflag", count(*) FILTER (WHERE NOT (taxdelinquencyyear IS NULL)) AS "taxdelinquencyyear", count(*) FILTER (WHERE NOT (censustractandblock IS NULL OR isnan(censustractandblock))) AS "censustractandblock" FROM property_records
),
long AS (UNPIVOT counts ON COLUMNS(*) INTO NAME "column" VALUE non_null),
pos AS (SELECT * FROM (VALUES ('id', 0), ('parcelid', 1), ('fips', 2), ('regionidcounty', 3), ('airconditioningtypeid', 4), ('architecturalstyletypeid', 5), ('basementsqft', 6), ('bathroomcnt', 7), ('bedroomcnt', 8), ('buildingclasstypeid', 9), ('buildingqualitytypeid', 10), ('calculatedbathnbr', 11), ('decktypeid', 12), ('calculatedfinishedsquarefeet', 13), ('finishedsquarefeet12', 14), ('finishedsquarefeet15', 15), ('finishedsquarefeet50', 16), ('fireplacecnt', 17), ('fullbathcnt', 18), ('garagecarcnt', 19), ('garagetotalsqft', 20), ('hashottuborspa', 21), ('heatingorsystemtypeid', 22), ('latitude', 23), ('longitude', 24), ('lotsizesquarefeet', 25), ('poolcnt', 26), ('poolsizesum', 27), ('propertycountylandusecode', 28), ('propertylandusetypeid', 29), ('propertyzoningdesc', 30), ('rawcensustractandblock', 31), ('regionidcity', 32), ('regionidneighborhood', 33), ('regionidzip', 34), ('roomcnt', 35), ('storytypeid', 36), ('threequarterbathnbr', 37), ('typeconstructiontypeid', 38), ('unitcnt', 39), ('yardbuildingsqft17', 40), ('yearbuilt', 41), ('numberofstories', 42), ('fireplaceflag', 43), ('structuretaxvaluedollarcnt', 44), ('taxvaluedollarcnt', 45), ('assessmentyear', 46), ('landtaxvaluedollarcnt', 47), ('taxamount', 48), ('taxdelinquencyflag', 49), ('taxdelinquencyyear', 50), ('censustractandblock', 51)) v("column", position)),
n AS (SELECT count(*) AS n FROM property_records)
SELECT l."column", CAST(p.position AS INTEGER) AS position, CAST(l.non_null AS BIGINT) AS non_null,
       CAST(round_even(0.64 * n.n, 0) AS BIGINT) AS threshold, l.non_null >= round_even(0.64 * n.n, 0) AS kept
FROM long l JOIN pos p ON p."column" = l."column" CROSS JOIN n
