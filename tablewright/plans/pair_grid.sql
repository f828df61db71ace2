-- Pairwise 10 by 10 joint distributions of the flower measures, with each histogram.
WITH mm AS (SELECT min((CASE WHEN isnan(sepal_length) THEN NULL ELSE sepal_length END)) AS sepal_length_lo, max((CASE WHEN isnan(sepal_length) THEN NULL ELSE sepal_length END)) AS sepal_length_hi, min((CASE WHEN isnan(sepal_width) THEN NULL ELSE sepal_width END)) AS sepal_width_lo, max((CASE WHEN isnan(sepal_width) THEN NULL ELSE sepal_width END)) AS sepal_width_hi, min((CASE WHEN isnan(petal_length) THEN NULL ELSE petal_length END)) AS petal_length_lo, max((CASE WHEN isnan(petal_length) THEN NULL ELSE petal_length END)) AS petal_length_hi, min((CASE WHEN isnan(petal_width) THEN NULL ELSE petal_width END)) AS petal_width_lo, max((CASE WHEN isnan(petal_width) THEN NULL ELSE petal_width END)) AS petal_width_hi FROM flowers),
e AS (SELECT CASE WHEN sepal_length_lo = sepal_length_hi THEN sepal_length_lo - 0.5 ELSE sepal_length_lo END AS sepal_length_a, CASE WHEN sepal_length_lo = sepal_length_hi THEN sepal_length_hi + 0.5 ELSE sepal_length_hi END AS sepal_length_b, CASE WHEN sepal_width_lo = sepal_width_hi THEN sepal_width_lo - 0.5 ELSE sepal_width_lo END AS sepal_width_a, CASE WHEN sepal_width_lo = sepal_width_hi THEN sepal_width_hi + 0.5 ELSE sepal_width_hi END AS sepal_width_b, CASE WHEN petal_length_lo = petal_length_hi THEN petal_length_lo - 0.5 ELSE petal_length_lo END AS petal_length_a, CASE WHEN petal_length_lo = petal_length_hi THEN petal_length_hi + 0.5 ELSE petal_length_hi END AS petal_length_b, CASE WHEN petal_width_lo = petal_width_hi THEN petal_width_lo - 0.5 ELSE petal_width_lo END AS petal_width_a, CASE WHEN petal_width_lo = petal_width_hi THEN petal_width_hi + 0.5 ELSE petal_width_hi END AS petal_width_b FROM mm),
binned AS (SELECT CASE WHEN (CASE WHEN isnan(sepal_length) THEN NULL ELSE sepal_length END) IS NULL THEN NULL ELSE (1 + CASE WHEN (CASE WHEN isnan(sepal_length) THEN NULL ELSE sepal_length END) >= sepal_length_a + 1 * ((sepal_length_b - sepal_length_a) / 10) THEN 1 ELSE 0 END + CASE WHEN (CASE WHEN isnan(sepal_length) THEN NULL ELSE sepal_length END) >= sepal_length_a + 2 * ((sepal_length_b - sepal_length_a) / 10) THEN 1 ELSE 0 END + CASE WHEN (CASE WHEN isnan(sepal_length) THEN NULL ELSE sepal_length END) >= sepal_length_a + 3 * ((sepal_length_b - sepal_length_a) / 10) THEN 1 ELSE 0 END + CASE WHEN (CASE WHEN isnan(sepal_length) THEN NULL ELSE sepal_length END) >= sepal_length_a + 4 * ((sepal_length_b - sepal_length_a) / 10) THEN 1 ELSE 0 END + CASE WHEN (CASE WHEN isnan(sepal_length) THEN NULL ELSE sepal_length END) >= sepal_length_a + 5 * ((sepal_length_b - sepal_length_a) / 10) THEN 1 ELSE 0 END + CASE WHEN (CASE WHEN isnan(sepal_length) THEN NULL ELSE sepal_length END) >= sepal_length_a + 6 * ((sepal_length_b - sepal_length_a) / 10) THEN 1 ELSE 0 END + CASE WHEN (CASE WHEN isnan(sepal_length) THEN NULL ELSE sepal_length END) >= sepal_length_a + 7 * ((sepal_length_b - sepal_length_a) / 10) THEN 1 ELSE 0 END + CASE WHEN (CASE WHEN isnan(sepal_length) THEN NULL ELSE sepal_length END) >= sepal_length_a + 8 * ((sepal_length_b - sepal_length_a) / 10) THEN 1 ELSE 0 END + CASE WHEN (CASE WHEN isnan(sepal_length) THEN NULL ELSE sepal_length END) >= sepal_length_a + 9 * ((sepal_length_b - sepal_length_a) / 10) THEN 1 ELSE 0 END) END AS b_sepal_length, CASE WHEN (CASE WHEN isnan(sepal_width) THEN NULL ELSE sepal_width END) IS NULL THEN NULL ELSE (1 + CASE WHEN (CASE WHEN isnan(sepal_width) THEN NULL ELSE sepal_width END) >= sepal_width_a + 1 * ((sepal_width_b - sepal_width_a) / 10) THEN 1 ELSE 0 END + CASE WHEN (CASE WHEN isnan(sepal_width) THEN NULL ELSE sepal_width END) >= sepal_width_a + 2 * ((sepal_width_b - sepal_width_a) / 10) THEN 1 ELSE 0 END + CASE WHEN (CASE WHEN isnan(sepal_width) THEN NULL ELSE sepal_width END) >= sepal_width_a + 3 * ((sepal_width_b - sepal_width_a) / 10) THEN 1 ELSE 0 END + CASE WHEN (CASE WHEN isnan(sepal_width) THEN NULL ELSE sepal_width END) >= sepal_width_a + 4 * ((sepal_width_b - sepal_width_a) / 10) THEN 1 ELSE 0 END + CASE WHEN (CASE WHEN isnan(sepal_width) THEN NULL ELSE sepal_width END) >= sepal_width_a + 5 * ((sepal_width_b - sepal_width_a) / 10) THEN 1 ELSE 0 END + CASE WHEN (CASE WHEN isnan(sepal_width) THEN NULL ELSE sepal_width END) >= sepal_width_a + 6 * ((sepal_width_b - sepal_width_a) / 10) THEN 1 ELSE 0 END + CASE WHEN (CASE WHEN isnan(sepal_width) THEN NULL ELSE sepal_width END) >= sepal_width_a + 7 * ((sepal_width_b - sepal_width_a) / 10) THEN 1 ELSE 0 END + CASE WHEN (CASE WHEN isnan(sepal_width) THEN NULL ELSE sepal_width END) >= sepal_width_a + 8 * ((sepal_width_b - sepal_width_a) / 10) THEN 1 ELSE 0 END + CASE WHEN (CASE WHEN isnan(sepal_width) THEN NULL ELSE sepal_width END) >= sepal_width_a + 9 * ((sepal_width_b - sepal_width_a) / 10) THEN 1 ELSE 0 END) END AS b_sepal_width, CASE WHEN (CASE WHEN isnan(petal_length) THEN NULL ELSE petal_length END) IS NULL THEN NULL ELSE (1 + CASE WHEN (CASE WHEN isnan(petal_length) THEN NULL ELSE petal_length END) >= petal_length_a + 1 * ((petal_length_b - petal_length_a) / 10) THEN 1 ELSE 0 END + CASE WHEN (CASE WHEN isnan(petal_length) THEN NULL ELSE petal_length END) >= petal_length_a + 2 * ((petal_length_b - petal_length_a) / 10) THEN 1 ELSE 0 END + CASE WHEN (CASE WHEN isnan(petal_length) THEN NULL ELSE petal_length END) >= petal_length_a + 3 * ((petal_length_b - petal_length_a) / 10) THEN 1 ELSE 0 END + CASE WHEN (CASE WHEN isnan(petal_length) THEN NULL ELSE petal_length END) >= petal_length_a + 4 * ((petal_length_b - petal_length_a) / 10) THEN 1 ELSE 0 END + CASE WHEN (CASE WHEN isnan(petal_length) THEN NULL ELSE petal_length END) >= petal_length_a + 5 * ((petal_length_b - petal_length_a) / 10) THEN 1 ELSE 0 END + CASE WHEN (CASE WHEN isnan(petal_length) THEN NULL ELSE petal_length END) >= petal_length_a + 6 * ((petal_length_b - petal_length_a) / 10) THEN 1 ELSE 0 END + CASE WHEN (CASE WHEN isnan(petal_length) THEN NULL ELSE petal_length END) >= petal_length_a + 7 * ((petal_length_b - petal_length_a) / 10) THEN 1 ELSE 0 END + CASE WHEN (CASE WHEN isnan(petal_length) THEN NULL ELSE petal_length END) >= petal_length_a + 8 * ((petal_length_b - petal_length_a) / 10) THEN 1 ELSE 0 END + CASE WHEN (CASE WHEN isnan(petal_length) THEN NULL ELSE petal_length END) >= petal_length_a + 9 * ((petal_length_b - petal_length_a) / 10) THEN 1 ELSE 0 END) END AS b_petal_length, CASE WHEN (CASE WHEN isnan(petal_width) THEN NULL ELSE petal_width END) IS NULL THEN NULL ELSE (1 + CASE WHEN (CASE WHEN isnan(petal_width) THEN NULL ELSE petal_width END) >= petal_width_a + 1 * ((petal_width_b - petal_width_a) / 10) THEN 1 ELSE 0 END + CASE WHEN (CASE WHEN isnan(petal_width) THEN NULL ELSE petal_width END) >= petal_width_a + 2 * ((petal_width_b - petal_width_a) / 10) THEN 1 ELSE 0 END + CASE WHEN (CASE WHEN isnan(petal_width) THEN NULL ELSE petal_width END) >= petal_width_a + 3 * ((petal_width_b - petal_width_a) / 10) THEN 1 ELSE 0 END + CASE WHEN (CASE WHEN isnan(petal_width) THEN NULL ELSE petal_width END) >= petal_width_a + 4 * ((petal_width_b - petal_width_a) / 10) THEN 1 ELSE 0 END + CASE WHEN (CASE WHEN isnan(petal_width) THEN NULL ELSE petal_width END) >= petal_width_a + 5 * ((petal_width_b - petal_width_a) / 10) THEN 1 ELSE 0 END + CASE WHEN (CASE WHEN isnan(petal_width) THEN NULL ELSE petal_width END) >= petal_width_a + 6 * ((petal_width_b - petal_width_a) / 10) THEN 1 ELSE 0 END + CASE WHEN (CASE WHEN isnan(petal_width) THEN NULL ELSE petal_width END) >= petal_width_a + 7 * ((petal_width_b - petal_width_a) / 10) THEN 1 ELSE 0 END + CASE WHEN (CASE WHEN isnan(petal_width) THEN NULL ELSE petal_width END) >= petal_width_a + 8 * ((petal_width_b - petal_width_a) / 10) THEN 1 ELSE 0 END + CASE WHEN (CASE WHEN isnan(petal_width) THEN NULL ELSE petal_width END) >= petal_width_a + 9 * ((petal_width_b - petal_width_a) / 10) THEN 1 ELSE 0 END) END AS b_petal_width FROM flowers CROSS JOIN e),
cells AS (
SELECT 'sepal_length' AS x, 'sepal_length' AS y, CAST(b_sepal_length AS INTEGER) AS x_bin, CAST(NULL AS INTEGER) AS y_bin FROM binned WHERE b_sepal_length IS NOT NULL
UNION ALL
SELECT 'sepal_length' AS x, 'sepal_width' AS y, CAST(b_sepal_length AS INTEGER) AS x_bin, CAST(b_sepal_width AS INTEGER) AS y_bin FROM binned WHERE b_sepal_length IS NOT NULL AND b_sepal_width IS NOT NULL
UNION ALL
SELECT 'sepal_length' AS x, 'petal_length' AS y, CAST(b_sepal_length AS INTEGER) AS x_bin, CAST(b_petal_length AS INTEGER) AS y_bin FROM binned WHERE b_sepal_length IS NOT NULL AND b_petal_length IS NOT NULL
UNION ALL
SELECT 'sepal_length' AS x, 'petal_width' AS y, CAST(b_sepal_length AS INTEGER) AS x_bin, CAST(b_petal_width AS INTEGER) AS y_bin FROM binned WHERE b_sepal_length IS NOT NULL AND b_petal_width IS NOT NULL
UNION ALL
SELECT 'sepal_width' AS x, 'sepal_length' AS y, CAST(b_sepal_width AS INTEGER) AS x_bin, CAST(b_sepal_length AS INTEGER) AS y_bin FROM binned WHERE b_sepal_width IS NOT NULL AND b_sepal_length IS NOT NULL
UNION ALL
SELECT 'sepal_width' AS x, 'sepal_width' AS y, CAST(b_sepal_width AS INTEGER) AS x_bin, CAST(NULL AS INTEGER) AS y_bin FROM binned WHERE b_sepal_width IS NOT NULL
UNION ALL
SELECT 'sepal_width' AS x, 'petal_length' AS y, CAST(b_sepal_width AS INTEGER) AS x_bin, CAST(b_petal_length AS INTEGER) AS y_bin FROM binned WHERE b_sepal_width IS NOT NULL AND b_petal_length IS NOT NULL
UNION ALL
SELECT 'sepal_width' AS x, 'petal_width' AS y, CAST(b_sepal_width AS INTEGER) AS x_bin, CAST(b_petal_width AS INTEGER) AS y_bin FROM binned WHERE b_sepal_width IS NOT NULL AND b_petal_width IS NOT NULL
UNION ALL
SELECT 'petal_length' AS x, 'sepal_length' AS y, CAST(b_petal_length AS INTEGER) AS x_bin, CAST(b_sepal_length AS INTEGER) AS y_bin FROM binned WHERE b_petal_length IS NOT NULL AND b_sepal_length IS NOT NULL
UNION ALL
SELECT 'petal_length' AS x, 'sepal_width' AS y, CAST(b_petal_length AS INTEGER) AS x_bin, CAST(b_sepal_width AS INTEGER) AS y_bin FROM binned WHERE b_petal_length IS NOT NULL AND b_sepal_width IS NOT NULL
UNION ALL
SELECT 'petal_length' AS x, 'petal_length' AS y, CAST(b_petal_length AS INTEGER) AS x_bin, CAST(NULL AS INTEGER) AS y_bin FROM binned WHERE b_petal_length IS NOT NULL
UNION ALL
SELECT 'petal_length' AS x, 'petal_width' AS y, CAST(b_petal_length AS INTEGER) AS x_bin, CAST(b_petal_width AS INTEGER) AS y_bin FROM binned WHERE b_petal_length IS NOT NULL AND b_petal_width IS NOT NULL
UNION ALL
SELECT 'petal_width' AS x, 'sepal_length' AS y, CAST(b_petal_width AS INTEGER) AS x_bin, CAST(b_sepal_length AS INTEGER) AS y_bin FROM binned WHERE b_petal_width IS NOT NULL AND b_sepal_length IS NOT NULL
UNION ALL
SELECT 'petal_width' AS x, 'sepal_width' AS y, CAST(b_petal_width AS INTEGER) AS x_bin, CAST(b_sepal_width AS INTEGER) AS y_bin FROM binned WHERE b_petal_width IS NOT NULL AND b_sepal_width IS NOT NULL
UNION ALL
SELECT 'petal_width' AS x, 'petal_length' AS y, CAST(b_petal_width AS INTEGER) AS x_bin, CAST(b_petal_length AS INTEGER) AS y_bin FROM binned WHERE b_petal_width IS NOT NULL AND b_petal_length IS NOT NULL
UNION ALL
SELECT 'petal_width' AS x, 'petal_width' AS y, CAST(b_petal_width AS INTEGER) AS x_bin, CAST(NULL AS INTEGER) AS y_bin FROM binned WHERE b_petal_width IS NOT NULL
)
SELECT x, y, x_bin, y_bin, CAST(count(*) AS BIGINT) AS count FROM cells GROUP BY x, y, x_bin, y_bin
