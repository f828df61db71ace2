-- Distribution of property records by their number of missing columns.
WITH r AS (SELECT CAST((id IS NULL) AS INTEGER) + CAST((parcelid IS NULL) AS INTEGER) + CAST((fips IS NULL) AS INTEGER) + CAST((regionidcounty IS NULL) AS INTEGER) + CAST((airconditioningtypeid IS NULL) AS INTEGER) + CAST((architecturalstyletypeid IS NULL) AS INTEGER) + CAST((basementsqft IS NULL OR isnan(basementsqft)) AS INTEGER) + CAST((bathroomcnt IS NULL OR isnan(bathroomcnt)) AS INTEGER) + CAST((bedroomcnt IS NULL OR isnan(bedroomcnt)) AS INTEGER) + CAST((buildingclasstypeid IS NULL) AS INTEGER) + CAST((buildingqualitytypeid IS NULL) AS INTEGER) + CAST((calculatedbathnbr IS NULL OR isnan(calculatedbathnbr)) AS INTEGER) + CAST((decktypeid IS NULL) AS INTEGER) + CAST((calculatedfinishedsquarefeet IS NULL OR isnan(calculatedfinishedsquarefeet)) AS INTEGER) + CAST((finishedsquarefeet12 IS NULL OR isnan(finishedsquarefeet12)) AS INTEGER) + CAST((finishedsquarefeet15 IS NULL OR isnan(finishedsquarefeet15)) AS INTEGER) + CAST((finishedsquarefeet50 IS NULL OR isnan(finishedsquarefeet50)) AS INTEGER) + CAST((fireplacecnt IS NULL OR isnan(fireplacecnt)) AS INTEGER) + CAST((fullbathcnt IS NULL OR isnan(fullbathcnt)) AS INTEGER) + CAST((garagecarcnt IS NULL OR isnan(garagecarcnt)) AS INTEGER) + CAST((garagetotalsqft IS NULL OR isnan(garagetotalsqft)) AS INTEGER) + CAST((hashottuborspa IS NULL) AS INTEGER) + CAST((heatingorsystemtypeid IS NULL) AS INTEGER) + CAST((latitude IS NULL OR isnan(latitude)) AS INTEGER) + CAST((longitude IS NULL OR isnan(longitude)) AS INTEGER) + CAST((lotsizesquarefeet IS NULL OR isnan(lotsizesquarefeet)) AS INTEGER) + CAST((poolcnt IS NULL OR isnan(poolcnt)) AS INTEGER) + CAST((poolsizesum IS NULL OR isnan(poolsizesum)) AS INTEGER) + CAST((propertycountylandusecode IS NULL) AS INTEGER) + CAST((propertylandusetypeid IS NULL) AS INTEGER) + CAST((propertyzoningdesc IS NULL) AS INTEGER) + CAST((rawcensustractandblock IS NULL OR isnan(rawcensustractandblock)) AS INTEGER) + CAST((regionidcity IS NULL) AS INTEGER) + CAST((regionidneighborhood IS NULL) AS INTEGER) + CAST((regionidzip IS NULL) AS INTEGER) + CAST((roomcnt IS NULL OR isnan(roomcnt)) AS INTEGER) + CAST((storytypeid IS NULL) AS INTEGER) + CAST((threequarterbathnbr IS NULL OR isnan(threequarterbathnbr)) AS INTEGER) + CAST((typeconstructiontypeid IS NULL) AS INTEGER) + CAST((unitcnt IS NULL OR isnan(unitcnt)) AS INTEGER) + CAST((yardbuildingsqft17 IS NULL OR isnan(yardbuildingsqft17)) AS INTEGER) + CAST((yearbuilt IS NULL) AS INTEGER) + CAST((numberofstories IS NULL OR isnan(numberofstories)) AS INTEGER) + CAST((fireplaceflag IS NULL) AS INTEGER) + CAST((structuretaxvaluedollarcnt IS NULL OR isnan(structuretaxvaluedollarcnt)) AS INTEGER) + CAST((taxvaluedollarcnt IS NULL OR isnan(taxvaluedollarcnt)) AS INTEGER) + CAST((assessmentyear IS NULL) AS INTEGER) + CAST((landtaxvaluedollarcnt IS NULL OR isnan(landtaxvaluedollarcnt)) AS INTEGER) + CAST((taxamount IS NULL OR isnan(taxamount)) AS INTEGER) + CAST((taxdelinquencyflag IS NULL) AS INTEGER) + CAST((taxdelinquencyyear IS NULL) AS INTEGER) + CAST((censustractandblock IS NULL OR isnan(censustractandblock)) AS INTEGER) AS k FROM property_records)
SELECT CAST(k AS INTEGER) AS num_cols_missing, 100.0 * k / 52 AS percent_cols_missing, CAST(count(*) AS BIGINT) AS count
FROM r GROUP BY k
