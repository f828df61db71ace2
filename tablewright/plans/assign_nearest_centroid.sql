-- Each flower labelled with the nearest of three stored centroids.
WITH used AS (
SELECT row_id, sepal_length AS x, petal_width AS y FROM flowers
WHERE sepal_length IS NOT NULL AND NOT isnan(sepal_length) AND petal_width IS NOT NULL AND NOT isnan(petal_width)
),
d AS (
SELECT row_id, (x - 5.0) * (x - 5.0) + (y - 0.25) * (y - 0.25) AS d0,
       (x - 5.9) * (x - 5.9) + (y - 1.3) * (y - 1.3) AS d1,
       (x - 6.6) * (x - 6.6) + (y - 2.0) * (y - 2.0) AS d2 FROM used
)
SELECT row_id,
       CAST(CASE WHEN d0 <= d1 AND d0 <= d2 THEN 0 WHEN d1 <= d2 THEN 1 ELSE 2 END AS INTEGER) AS cluster,
       sqrt(least(d0, d1, d2)) AS distance
FROM d
