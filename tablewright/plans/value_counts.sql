-- Frequency of every distinct value of each text column of the property records.
SELECT 'hashottuborspa' AS "column", hashottuborspa AS value, CAST(count(*) AS BIGINT) AS count FROM property_records WHERE hashottuborspa IS NOT NULL GROUP BY hashottuborspa
UNION ALL
SELECT 'propertycountylandusecode' AS "column", propertycountylandusecode AS value, CAST(count(*) AS BIGINT) AS count FROM property_records WHERE propertycountylandusecode IS NOT NULL GROUP BY propertycountylandusecode
UNION ALL
SELECT 'propertyzoningdesc' AS "column", propertyzoningdesc AS value, CAST(count(*) AS BIGINT) AS count FROM property_records WHERE propertyzoningdesc IS NOT NULL GROUP BY propertyzoningdesc
UNION ALL
SELECT 'fireplaceflag' AS "column", fireplaceflag AS value, CAST(count(*) AS BIGINT) AS count FROM property_records WHERE fireplaceflag IS NOT NULL GROUP BY fireplaceflag
UNION ALL
SELECT 'taxdelinquencyflag' AS "column", taxdelinquencyflag AS value, CAST(count(*) AS BIGINT) AS count FROM property_records WHERE taxdelinquencyflag IS NOT NULL GROUP BY taxdelinquencyflag
