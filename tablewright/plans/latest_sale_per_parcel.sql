-- Every sale on its parcel's latest sale date, ties and copies kept.
SELECT id, parcelid, logerror, transactiondate FROM predictions s
WHERE transactiondate = (SELECT max(transactiondate) FROM predictions t WHERE t.parcelid = s.parcelid)
