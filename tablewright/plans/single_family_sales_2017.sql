-- All 2017 sales of parcels with a single-family property record.
SELECT s.id, s.parcelid, s.logerror, s.transactiondate FROM predictions s
WHERE s.transactiondate >= DATE '2017-01-01' AND s.transactiondate < DATE '2018-01-01'
  AND s.parcelid IN (
    SELECT p.parcelid FROM property_records p JOIN propertylandusetype l ON l.propertylandusetypeid = p.propertylandusetypeid
    WHERE l.propertylandusedesc IN ('Single Family Residential', 'Inferred Single Family Residential'))
