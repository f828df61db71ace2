-- Every recorded sale with the reason why the acquired dataset lacks it, or 'kept'.
WITH sale AS (SELECT DISTINCT ON (id) id, parcelid, transactiondate FROM predictions)
SELECT id, parcelid,
  CASE WHEN transactiondate IS NULL THEN 'no date'
       WHEN NOT EXISTS (SELECT 1 FROM property_records p WHERE p.parcelid = s.parcelid) THEN 'no property'
       WHEN NOT EXISTS (SELECT 1 FROM property_records p JOIN propertylandusetype u USING (propertylandusetypeid)
                        WHERE p.parcelid = s.parcelid AND u.propertylandusedesc IN
                              ('Single Family Residential', 'Inferred Single Family Residential')) THEN 'not single family'
       WHEN EXISTS (SELECT 1 FROM predictions o WHERE o.parcelid = s.parcelid AND o.transactiondate > s.transactiondate)
         THEN 'superseded'
       WHEN year(transactiondate) <> 2017 THEN 'other year'
       ELSE 'kept' END AS outcome
FROM sale s
