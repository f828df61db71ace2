-- Missing values from the lower median of the zip, else of the county code, else of all records.
WITH long AS (
    SELECT p.regionidzip, p.fips, v.name, v.value
    FROM property_records p, LATERAL (VALUES
        ('yearbuilt', CAST(p.yearbuilt AS DOUBLE)), ('area', p.calculatedfinishedsquarefeet), ('lot', p.lotsizesquarefeet),
        ('structure', p.structuretaxvaluedollarcnt), ('value', p.taxvaluedollarcnt), ('tax', p.taxamount)) v(name, value)
    WHERE v.value IS NOT NULL AND NOT isnan(v.value)
), zips AS (
    SELECT regionidzip, name, list_sort(list(value))[(count(*) - 1) // 2 + 1] AS median FROM long GROUP BY ALL
), counties AS (
    SELECT fips, name, list_sort(list(value))[(count(*) - 1) // 2 + 1] AS median FROM long GROUP BY ALL
), everywhere AS (
    SELECT name, list_sort(list(value))[(count(*) - 1) // 2 + 1] AS median FROM long GROUP BY ALL
), cells AS (
    SELECT p.id, p.parcelid, p.regionidzip, p.fips, v.name, CASE WHEN NOT isnan(v.value) THEN v.value END AS value
    FROM property_records p, LATERAL (VALUES
        ('yearbuilt', CAST(p.yearbuilt AS DOUBLE)), ('area', p.calculatedfinishedsquarefeet), ('lot', p.lotsizesquarefeet),
        ('structure', p.structuretaxvaluedollarcnt), ('value', p.taxvaluedollarcnt), ('tax', p.taxamount)) v(name, value)
), filled AS (
    SELECT c.id, c.parcelid, c.name, c.value, coalesce(c.value, z.median, f.median, e.median) AS result
    FROM cells c
    LEFT JOIN zips z ON z.regionidzip = c.regionidzip AND z.name = c.name
    LEFT JOIN counties f ON f.fips = c.fips AND f.name = c.name
    LEFT JOIN everywhere e ON e.name = c.name
)
SELECT id, parcelid,
       CAST(max(result) FILTER (name = 'yearbuilt') AS INTEGER) AS yearbuilt,
       max(result) FILTER (name = 'area') AS calculatedfinishedsquarefeet,
       max(result) FILTER (name = 'lot') AS lotsizesquarefeet,
       max(result) FILTER (name = 'structure') AS structuretaxvaluedollarcnt,
       max(result) FILTER (name = 'value') AS taxvaluedollarcnt,
       max(result) FILTER (name = 'tax') AS taxamount,
       CAST(count(*) FILTER (value IS NULL AND result IS NOT NULL) AS INTEGER) AS imputed
FROM filled GROUP BY id, parcelid
