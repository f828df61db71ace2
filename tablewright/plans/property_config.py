"""Constants of the property-valuation workload, kept in one place.

Operators take all of these as arguments; only the property jobs bind them.
"""

# Land-use descriptions that count as single-family residences (exact text).
SINGLE_FAMILY_LABELS = ["Single Family Residential", "Inferred Single Family Residential"]

# Year of sales kept by the acquisition query.
SALE_YEAR = 2017

# Code lookups: (lookup table, code column, description column, output alias),
# in the order their descriptions are appended to acquired rows.
LOOKUPS = [
    ("airconditioningtype", "airconditioningtypeid", "airconditioningdesc", "aircon"),
    ("architecturalstyletype", "architecturalstyletypeid", "architecturalstyledesc", "architecture"),
    ("buildingclasstype", "buildingclasstypeid", "buildingclassdesc", "building_class"),
    ("heatingorsystemtype", "heatingorsystemtypeid", "heatingorsystemdesc", "heating"),
    ("propertylandusetype", "propertylandusetypeid", "propertylandusedesc", "landuse"),
    ("storytype", "storytypeid", "storydesc", "story"),
    ("typeconstructiontype", "typeconstructiontypeid", "typeconstructiondesc", "construct_type"),
]

# Defaults for missing values with a known meaning: no heating or aircon is the
# text 'None'; no basement, garage or pool is 0; a missing unit count is 1.
FILL_DEFAULTS = {
    "heating": "None",
    "aircon": "None",
    "basementsqft": 0,
    "garagecarcnt": 0,
    "garagetotalsqft": 0,
    "unitcnt": 1,
    "poolcnt": 0,
}

# Share of rows a column must fill to be kept, and share of kept columns a row must fill.
PROPERTY_COLUMN_SHARE = 0.64
PROPERTY_ROW_SHARE = 0.75

# Year that ages are measured from.
AGE_AS_OF_YEAR = 2022

# Renames applied by feature engineering.
RENAMES = {
    "fips": "county",
    "bedroomcnt": "bedrooms",
    "bathroomcnt": "bathrooms",
    "calculatedfinishedsquarefeet": "area",
    "taxvaluedollarcnt": "home_value",
    "yearbuilt": "year_built",
    "taxamount": "tax_amount",
}

# Labels kept as they are when collapsing; all others become 'Other'.
AIRCON_KEEP = ["None", "Central"]
HEATING_KEEP = ["Central", "None", "Floor/Wall"]

# County codes and their names; other codes become null.
COUNTY_NAMES = {6037: "LA County", 6059: "Orange County", 6111: "Ventura County"}

# Home-size labels for (0, q1], (q1, q3], (q3, max] of floor area.
HOME_SIZE_LABELS = ["small", "medium", "large"]

# Columns dropped when preparing the modelling table.
PREPARED_DROP = [
    "parcelid", "buildingqualitytypeid", "censustractandblock",
    "heatingorsystemtypeid", "propertylandusetypeid", "year_built",
    "rawcensustractandblock", "landuse", "fullbathcnt", "basementsqft",
    "assessmentyear", "regionidcounty", "regionidzip", "regionidcity",
    "propertycountylandusecode", "propertyzoningdesc", "calculatedbathnbr",
    "finishedsquarefeet12", "garagecarcnt", "landtaxvaluedollarcnt",
    "structuretaxvaluedollarcnt", "home_value", "unitcnt", "roomcnt",
]

# Seed of repeatable splits and samples.
SEED = 514

# Measures screened for interquartile outliers in raw property records.
OUTLIER_MEASURES = [
    "bedroomcnt", "bathroomcnt", "calculatedfinishedsquarefeet",
    "lotsizesquarefeet", "taxvaluedollarcnt", "taxamount",
]

# Measures profiled with bins and histograms.
BINNED_MEASURES = [
    "bathroomcnt", "bedroomcnt", "calculatedfinishedsquarefeet", "lotsizesquarefeet",
    "yearbuilt", "taxvaluedollarcnt", "taxamount",
]

# Measures with exact and approximate quartiles.
QUARTILE_MEASURES = ["calculatedfinishedsquarefeet", "taxvaluedollarcnt", "lotsizesquarefeet"]

# Measures of the correlation heatmap of engineered sales.
CORRELATION_MEASURES = [
    "age", "bedrooms", "bathrooms", "area", "lotsizesquarefeet",
    "structuretaxvaluedollarcnt", "home_value", "tax_amount", "logerror", "abs_error",
]

# Age bands of the error comparison.
AGE_BAND_EDGES = [0, 25, 50, 100]

# Significance level of the hypothesis tests.
ALPHA = 0.05

# Declared schema of the property records, used to read them from text formats.
PROPERTY_SCHEMA = (
    "id bigint, parcelid bigint, fips int, regionidcounty int, airconditioningtypeid int, "
    "architecturalstyletypeid int, basementsqft double, bathroomcnt double, bedroomcnt double, "
    "buildingclasstypeid int, buildingqualitytypeid int, calculatedbathnbr double, decktypeid int, "
    "calculatedfinishedsquarefeet double, finishedsquarefeet12 double, finishedsquarefeet15 double, "
    "finishedsquarefeet50 double, fireplacecnt double, fullbathcnt double, garagecarcnt double, "
    "garagetotalsqft double, hashottuborspa string, heatingorsystemtypeid int, latitude double, "
    "longitude double, lotsizesquarefeet double, poolcnt double, poolsizesum double, "
    "propertycountylandusecode string, propertylandusetypeid int, propertyzoningdesc string, "
    "rawcensustractandblock double, regionidcity int, regionidneighborhood int, regionidzip int, "
    "roomcnt double, storytypeid int, threequarterbathnbr double, typeconstructiontypeid int, "
    "unitcnt double, yardbuildingsqft17 double, yearbuilt int, numberofstories double, "
    "fireplaceflag string, structuretaxvaluedollarcnt double, taxvaluedollarcnt double, "
    "assessmentyear int, landtaxvaluedollarcnt double, taxamount double, taxdelinquencyflag string, "
    "taxdelinquencyyear int, censustractandblock double"
)

# Numeric features whose trend with the error is drawn, and the columns whose categories are compared.
TREND_FEATURES = ["bathrooms", "bedrooms", "area", "garagetotalsqft", "latitude", "longitude", "lotsizesquarefeet",
                  "tax_amount", "age", "openness", "tax_per_sqft", "est_tax_rate", "val_per_sqft"]
TEXT_COLUMNS = ["county", "aircon", "heating", "home_size", "landuse", "propertycountylandusecode", "propertyzoningdesc"]
CODE_COLUMNS = ["regionidcity", "regionidzip", "year_built"]

# Features of the valuation-error models, in the order in which ties are decided.
MODEL_FEATURES = ["bathrooms", "bedrooms", "area", "garagetotalsqft", "latitude", "longitude", "lotsizesquarefeet", "poolcnt",
                  "tax_amount", "age", "openness", "tax_per_sqft", "est_tax_rate", "val_per_sqft"]

# Measures that are filled from similar homes where they are missing.
IMPUTED_FEATURES = ["yearbuilt", "calculatedfinishedsquarefeet", "lotsizesquarefeet", "structuretaxvaluedollarcnt",
                    "taxvaluedollarcnt", "taxamount"]
