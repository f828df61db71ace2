-- Latest sale date of every parcel in the sale records.
SELECT parcelid, max(transactiondate) AS last_date FROM predictions GROUP BY parcelid
