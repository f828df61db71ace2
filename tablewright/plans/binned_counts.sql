-- Ten equal-width right-closed bins per property measure, empty bins included.
WITH 
bathroomcnt_mm AS (SELECT min(CAST((CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END) AS DOUBLE)) AS lo0, max(CAST((CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END) AS DOUBLE)) AS hi0 FROM property_records),
bathroomcnt_e AS (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM bathroomcnt_mm WHERE lo0 IS NOT NULL),
bathroomcnt_grid AS (SELECT 'bathroomcnt' AS "column", CAST(i AS INTEGER) AS bin, a + (i - 1) * ((b - a) / 10) AS lo, a + i * ((b - a) / 10) AS hi FROM bathroomcnt_e, range(1, 11) t(i)),
bathroomcnt_v AS (SELECT 1 + CASE WHEN CAST((CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END) AS DOUBLE) > a + 1 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END) AS DOUBLE) > a + 2 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END) AS DOUBLE) > a + 3 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END) AS DOUBLE) > a + 4 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END) AS DOUBLE) > a + 5 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END) AS DOUBLE) > a + 6 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END) AS DOUBLE) > a + 7 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END) AS DOUBLE) > a + 8 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END) AS DOUBLE) > a + 9 * ((b - a) / 10) THEN 1 ELSE 0 END AS bin FROM property_records, bathroomcnt_e WHERE CAST((CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END) AS DOUBLE) IS NOT NULL),
bathroomcnt_c AS (SELECT bin, count(*) AS n FROM bathroomcnt_v GROUP BY bin),
bathroomcnt_out AS (SELECT g."column", g.bin, g.lo, g.hi, CAST(coalesce(c.n, 0) AS BIGINT) AS count FROM bathroomcnt_grid g LEFT JOIN bathroomcnt_c c ON c.bin = g.bin),
bedroomcnt_mm AS (SELECT min(CAST((CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END) AS DOUBLE)) AS lo0, max(CAST((CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END) AS DOUBLE)) AS hi0 FROM property_records),
bedroomcnt_e AS (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM bedroomcnt_mm WHERE lo0 IS NOT NULL),
bedroomcnt_grid AS (SELECT 'bedroomcnt' AS "column", CAST(i AS INTEGER) AS bin, a + (i - 1) * ((b - a) / 10) AS lo, a + i * ((b - a) / 10) AS hi FROM bedroomcnt_e, range(1, 11) t(i)),
bedroomcnt_v AS (SELECT 1 + CASE WHEN CAST((CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END) AS DOUBLE) > a + 1 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END) AS DOUBLE) > a + 2 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END) AS DOUBLE) > a + 3 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END) AS DOUBLE) > a + 4 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END) AS DOUBLE) > a + 5 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END) AS DOUBLE) > a + 6 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END) AS DOUBLE) > a + 7 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END) AS DOUBLE) > a + 8 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END) AS DOUBLE) > a + 9 * ((b - a) / 10) THEN 1 ELSE 0 END AS bin FROM property_records, bedroomcnt_e WHERE CAST((CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END) AS DOUBLE) IS NOT NULL),
bedroomcnt_c AS (SELECT bin, count(*) AS n FROM bedroomcnt_v GROUP BY bin),
bedroomcnt_out AS (SELECT g."column", g.bin, g.lo, g.hi, CAST(coalesce(c.n, 0) AS BIGINT) AS count FROM bedroomcnt_grid g LEFT JOIN bedroomcnt_c c ON c.bin = g.bin),
calculatedfinishedsquarefeet_mm AS (SELECT min(CAST((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END) AS DOUBLE)) AS lo0, max(CAST((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END) AS DOUBLE)) AS hi0 FROM property_records),
calculatedfinishedsquarefeet_e AS (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM calculatedfinishedsquarefeet_mm WHERE lo0 IS NOT NULL),
calculatedfinishedsquarefeet_grid AS (SELECT 'calculatedfinishedsquarefeet' AS "column", CAST(i AS INTEGER) AS bin, a + (i - 1) * ((b - a) / 10) AS lo, a + i * ((b - a) / 10) AS hi FROM calculatedfinishedsquarefeet_e, range(1, 11) t(i)),
calculatedfinishedsquarefeet_v AS (SELECT 1 + CASE WHEN CAST((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END) AS DOUBLE) > a + 1 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END) AS DOUBLE) > a + 2 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END) AS DOUBLE) > a + 3 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END) AS DOUBLE) > a + 4 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END) AS DOUBLE) > a + 5 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END) AS DOUBLE) > a + 6 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END) AS DOUBLE) > a + 7 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END) AS DOUBLE) > a + 8 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END) AS DOUBLE) > a + 9 * ((b - a) / 10) THEN 1 ELSE 0 END AS bin FROM property_records, calculatedfinishedsquarefeet_e WHERE CAST((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END) AS DOUBLE) IS NOT NULL),
calculatedfinishedsquarefeet_c AS (SELECT bin, count(*) AS n FROM calculatedfinishedsquarefeet_v GROUP BY bin),
calculatedfinishedsquarefeet_out AS (SELECT g."column", g.bin, g.lo, g.hi, CAST(coalesce(c.n, 0) AS BIGINT) AS count FROM calculatedfinishedsquarefeet_grid g LEFT JOIN calculatedfinishedsquarefeet_c c ON c.bin = g.bin),
lotsizesquarefeet_mm AS (SELECT min(CAST((CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END) AS DOUBLE)) AS lo0, max(CAST((CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END) AS DOUBLE)) AS hi0 FROM property_records),
lotsizesquarefeet_e AS (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM lotsizesquarefeet_mm WHERE lo0 IS NOT NULL),
lotsizesquarefeet_grid AS (SELECT 'lotsizesquarefeet' AS "column", CAST(i AS INTEGER) AS bin, a + (i - 1) * ((b - a) / 10) AS lo, a + i * ((b - a) / 10) AS hi FROM lotsizesquarefeet_e, range(1, 11) t(i)),
lotsizesquarefeet_v AS (SELECT 1 + CASE WHEN CAST((CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END) AS DOUBLE) > a + 1 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END) AS DOUBLE) > a + 2 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END) AS DOUBLE) > a + 3 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END) AS DOUBLE) > a + 4 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END) AS DOUBLE) > a + 5 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END) AS DOUBLE) > a + 6 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END) AS DOUBLE) > a + 7 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END) AS DOUBLE) > a + 8 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END) AS DOUBLE) > a + 9 * ((b - a) / 10) THEN 1 ELSE 0 END AS bin FROM property_records, lotsizesquarefeet_e WHERE CAST((CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END) AS DOUBLE) IS NOT NULL),
lotsizesquarefeet_c AS (SELECT bin, count(*) AS n FROM lotsizesquarefeet_v GROUP BY bin),
lotsizesquarefeet_out AS (SELECT g."column", g.bin, g.lo, g.hi, CAST(coalesce(c.n, 0) AS BIGINT) AS count FROM lotsizesquarefeet_grid g LEFT JOIN lotsizesquarefeet_c c ON c.bin = g.bin),
yearbuilt_mm AS (SELECT min(CAST(yearbuilt AS DOUBLE)) AS lo0, max(CAST(yearbuilt AS DOUBLE)) AS hi0 FROM property_records),
yearbuilt_e AS (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM yearbuilt_mm WHERE lo0 IS NOT NULL),
yearbuilt_grid AS (SELECT 'yearbuilt' AS "column", CAST(i AS INTEGER) AS bin, a + (i - 1) * ((b - a) / 10) AS lo, a + i * ((b - a) / 10) AS hi FROM yearbuilt_e, range(1, 11) t(i)),
yearbuilt_v AS (SELECT 1 + CASE WHEN CAST(yearbuilt AS DOUBLE) > a + 1 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(yearbuilt AS DOUBLE) > a + 2 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(yearbuilt AS DOUBLE) > a + 3 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(yearbuilt AS DOUBLE) > a + 4 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(yearbuilt AS DOUBLE) > a + 5 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(yearbuilt AS DOUBLE) > a + 6 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(yearbuilt AS DOUBLE) > a + 7 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(yearbuilt AS DOUBLE) > a + 8 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST(yearbuilt AS DOUBLE) > a + 9 * ((b - a) / 10) THEN 1 ELSE 0 END AS bin FROM property_records, yearbuilt_e WHERE CAST(yearbuilt AS DOUBLE) IS NOT NULL),
yearbuilt_c AS (SELECT bin, count(*) AS n FROM yearbuilt_v GROUP BY bin),
yearbuilt_out AS (SELECT g."column", g.bin, g.lo, g.hi, CAST(coalesce(c.n, 0) AS BIGINT) AS count FROM yearbuilt_grid g LEFT JOIN yearbuilt_c c ON c.bin = g.bin),
taxvaluedollarcnt_mm AS (SELECT min(CAST((CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END) AS DOUBLE)) AS lo0, max(CAST((CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END) AS DOUBLE)) AS hi0 FROM property_records),
taxvaluedollarcnt_e AS (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM taxvaluedollarcnt_mm WHERE lo0 IS NOT NULL),
taxvaluedollarcnt_grid AS (SELECT 'taxvaluedollarcnt' AS "column", CAST(i AS INTEGER) AS bin, a + (i - 1) * ((b - a) / 10) AS lo, a + i * ((b - a) / 10) AS hi FROM taxvaluedollarcnt_e, range(1, 11) t(i)),
taxvaluedollarcnt_v AS (SELECT 1 + CASE WHEN CAST((CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END) AS DOUBLE) > a + 1 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END) AS DOUBLE) > a + 2 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END) AS DOUBLE) > a + 3 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END) AS DOUBLE) > a + 4 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END) AS DOUBLE) > a + 5 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END) AS DOUBLE) > a + 6 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END) AS DOUBLE) > a + 7 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END) AS DOUBLE) > a + 8 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END) AS DOUBLE) > a + 9 * ((b - a) / 10) THEN 1 ELSE 0 END AS bin FROM property_records, taxvaluedollarcnt_e WHERE CAST((CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END) AS DOUBLE) IS NOT NULL),
taxvaluedollarcnt_c AS (SELECT bin, count(*) AS n FROM taxvaluedollarcnt_v GROUP BY bin),
taxvaluedollarcnt_out AS (SELECT g."column", g.bin, g.lo, g.hi, CAST(coalesce(c.n, 0) AS BIGINT) AS count FROM taxvaluedollarcnt_grid g LEFT JOIN taxvaluedollarcnt_c c ON c.bin = g.bin),
taxamount_mm AS (SELECT min(CAST((CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END) AS DOUBLE)) AS lo0, max(CAST((CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END) AS DOUBLE)) AS hi0 FROM property_records),
taxamount_e AS (SELECT lo0 - CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS a, hi0 + CASE WHEN lo0 = hi0 THEN (CASE WHEN lo0 = 0 THEN 0.001 ELSE 0.001 * abs(lo0) END) ELSE 0 END AS b FROM taxamount_mm WHERE lo0 IS NOT NULL),
taxamount_grid AS (SELECT 'taxamount' AS "column", CAST(i AS INTEGER) AS bin, a + (i - 1) * ((b - a) / 10) AS lo, a + i * ((b - a) / 10) AS hi FROM taxamount_e, range(1, 11) t(i)),
taxamount_v AS (SELECT 1 + CASE WHEN CAST((CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END) AS DOUBLE) > a + 1 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END) AS DOUBLE) > a + 2 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END) AS DOUBLE) > a + 3 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END) AS DOUBLE) > a + 4 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END) AS DOUBLE) > a + 5 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END) AS DOUBLE) > a + 6 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END) AS DOUBLE) > a + 7 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END) AS DOUBLE) > a + 8 * ((b - a) / 10) THEN 1 ELSE 0 END + CASE WHEN CAST((CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END) AS DOUBLE) > a + 9 * ((b - a) / 10) THEN 1 ELSE 0 END AS bin FROM property_records, taxamount_e WHERE CAST((CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END) AS DOUBLE) IS NOT NULL),
taxamount_c AS (SELECT bin, count(*) AS n FROM taxamount_v GROUP BY bin),
taxamount_out AS (SELECT g."column", g.bin, g.lo, g.hi, CAST(coalesce(c.n, 0) AS BIGINT) AS count FROM taxamount_grid g LEFT JOIN taxamount_c c ON c.bin = g.bin)
SELECT * FROM bathroomcnt_out
UNION ALL
SELECT * FROM bedroomcnt_out
UNION ALL
SELECT * FROM calculatedfinishedsquarefeet_out
UNION ALL
SELECT * FROM lotsizesquarefeet_out
UNION ALL
SELECT * FROM yearbuilt_out
UNION ALL
SELECT * FROM taxvaluedollarcnt_out
UNION ALL
SELECT * FROM taxamount_out
