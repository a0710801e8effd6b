-- Monthly benchmark price per region and property type, report areas matched through the crosswalk.
WITH h AS (
WITH cells AS (
  SELECT source_file, line_no, nullif(c0, '') AS c0, nullif(c1, '') AS c1, nullif(c2, '') AS c2, nullif(c3, '') AS c3,
    nullif(c4, '') AS c4, nullif(c5, '') AS c5, nullif(c6, '') AS c6, nullif(c7, '') AS c7, nullif(c8, '') AS c8,
    nullif(c9, '') AS c9, nullif(c10, '') AS c10
  FROM price_reports
),
data AS (
  SELECT *, last_value(c0 IGNORE NULLS) OVER (PARTITION BY source_file ORDER BY line_no
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS label,
    regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '-([A-Za-z]{3})[A-Za-z]*([0-9]{4})\.csv$', 1) AS mon,
    regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '-([A-Za-z]{3})[A-Za-z]*([0-9]{4})\.csv$', 2) AS yr
  FROM cells WHERE c10 IS NOT NULL
)
SELECT
  CASE label WHEN 'Residential / Composite' THEN 'Composite' WHEN 'Single Family Detached' THEN 'House' ELSE label END AS property_type,
  c1 AS area,
  TRY_CAST(trunc(TRY_CAST(regexp_replace(c2, '[$,\s]', '', 'g') AS DECIMAL(38, 10))) AS INTEGER) AS benchmark_price,
  TRY_CAST(c3 AS DOUBLE) AS price_index,
  CAST(round(TRY_CAST(regexp_replace(c4, '[%\s]', '', 'g') AS DECIMAL(38, 10)) * 0.01, 3) AS DOUBLE) AS "1_month_change_percentage",
  CAST(round(TRY_CAST(regexp_replace(c5, '[%\s]', '', 'g') AS DECIMAL(38, 10)) * 0.01, 3) AS DOUBLE) AS "3_month_change_percentage",
  CAST(round(TRY_CAST(regexp_replace(c6, '[%\s]', '', 'g') AS DECIMAL(38, 10)) * 0.01, 3) AS DOUBLE) AS "6_month_change_percentage",
  CAST(round(TRY_CAST(regexp_replace(c7, '[%\s]', '', 'g') AS DECIMAL(38, 10)) * 0.01, 3) AS DOUBLE) AS "1_year_change_percentage",
  CAST(round(TRY_CAST(regexp_replace(c8, '[%\s]', '', 'g') AS DECIMAL(38, 10)) * 0.01, 3) AS DOUBLE) AS "3_year_change_percentage",
  CAST(round(TRY_CAST(regexp_replace(c9, '[%\s]', '', 'g') AS DECIMAL(38, 10)) * 0.01, 3) AS DOUBLE) AS "5_year_change_percentage",
  CAST(round(TRY_CAST(regexp_replace(c10, '[%\s]', '', 'g') AS DECIMAL(38, 10)) * 0.01, 3) AS DOUBLE) AS "10_year_change_percentage",
  CASE WHEN mon <> '' AND instr('JanFebMarAprMayJunJulAugSepOctNovDec', upper(substr(mon, 1, 1)) || lower(substr(mon, 2))) % 3 = 1
       THEN make_date(CAST(yr AS INTEGER),
                      CAST((instr('JanFebMarAprMayJunJulAugSepOctNovDec', upper(substr(mon, 1, 1)) || lower(substr(mon, 2))) + 2) / 3 AS INTEGER), 1)
  END AS time
FROM data
)
, b AS (SELECT DISTINCT region_name, unnest(string_split(aliases, ';')) AS alias FROM region_aliases WHERE source = 'report')
SELECT b.region_name, h.property_type, h.time, count(*) AS n_rows, avg(h.benchmark_price) AS benchmark_price,
  avg(h.price_index) AS price_index
FROM h JOIN b ON h.area = b.alias GROUP BY 1, 2, 3
