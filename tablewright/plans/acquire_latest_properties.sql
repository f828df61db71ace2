-- Single-family properties paired with their latest sale, when that sale is in 2017.
WITH latest AS (
    SELECT parcelid, max(transactiondate) AS last_date
    FROM predictions
    WHERE transactiondate IS NOT NULL
    GROUP BY parcelid
)
SELECT p.*, s.logerror,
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
