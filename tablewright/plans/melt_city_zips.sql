-- The city-to-zip sheet as long (City, regionidzip) pairs.
SELECT city AS "City", CAST(zip_1 AS BIGINT) AS regionidzip FROM city_zips WHERE zip_1 IS NOT NULL
UNION ALL
SELECT city AS "City", CAST(zip_2 AS BIGINT) AS regionidzip FROM city_zips WHERE zip_2 IS NOT NULL
UNION ALL
SELECT city AS "City", CAST(zip_3 AS BIGINT) AS regionidzip FROM city_zips WHERE zip_3 IS NOT NULL
UNION ALL
SELECT city AS "City", CAST(zip_4 AS BIGINT) AS regionidzip FROM city_zips WHERE zip_4 IS NOT NULL
UNION ALL
SELECT city AS "City", CAST(zip_5 AS BIGINT) AS regionidzip FROM city_zips WHERE zip_5 IS NOT NULL
UNION ALL
SELECT city AS "City", CAST(zip_6 AS BIGINT) AS regionidzip FROM city_zips WHERE zip_6 IS NOT NULL
