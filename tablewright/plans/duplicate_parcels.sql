-- Property records whose parcel is loaded more than once.
WITH c AS (SELECT parcelid, count(*) AS copies, min(id) AS first_id FROM property_records GROUP BY parcelid HAVING count(*) > 1)
SELECT p.id, p.parcelid, CAST(c.copies AS BIGINT) AS copies, c.first_id FROM property_records p JOIN c ON c.parcelid = p.parcelid
