-- Rent, listings, nightly price and composite home price per region and year.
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
),
s AS (
  SELECT regexp_extract(release, '^(.*)/[^/]*$', 1) AS folder,
         TRY_CAST(regexp_extract(release, 'oct-([0-9]{4})', 1) AS INTEGER) AS survey_year,
         regexp_extract(regexp_extract(release, '([^/]*)$', 1), '^(average|median)_rent_oct-[0-9]{4}\.csv$', 1) AS stat,
         area,
         CASE WHEN total = '**' THEN NULL ELSE TRY_CAST(replace(total, ',', '') AS DOUBLE) END AS v
  FROM rent_surveys
),
pairs AS (
  SELECT a.folder, a.survey_year, a.area, a.v AS average_total, m.v AS median_total
  FROM s a JOIN s m ON a.folder = m.folder AND a.survey_year = m.survey_year AND a.area = m.area
  WHERE a.stat = 'average' AND m.stat = 'median'
),
bridge AS (
  SELECT DISTINCT region_name, unnest(string_split(aliases, ';')) AS alias
  FROM region_aliases WHERE source = 'survey'
)
, rent AS (
  SELECT b.region_name, p.survey_year AS year, avg(p.median_total) AS median_rent, avg(p.average_total) AS average_rent
  FROM pairs p JOIN bridge b ON p.area = b.alias GROUP BY 1, 2
),
lb AS (SELECT DISTINCT region_name, unnest(string_split(aliases, ';')) AS alias FROM region_aliases WHERE source = 'listing'),
rb AS (SELECT DISTINCT region_name, unnest(string_split(aliases, ';')) AS alias FROM region_aliases WHERE source = 'report'),
lr AS (SELECT DISTINCT id, scrape_id, last_scraped, neighbourhood_cleansed, price FROM listing_snapshots),
stays AS (
  SELECT lb.region_name, CAST(year(lr.last_scraped) AS INTEGER) AS year, count(DISTINCT lr.id) AS n_listings,
    avg(TRY_CAST(trunc(TRY_CAST(regexp_replace(lr.price, '[$,\s]', '', 'g') AS DECIMAL(38, 10))) AS INTEGER)) AS avg_nightly_price
  FROM lr JOIN lb ON lr.neighbourhood_cleansed = lb.alias GROUP BY 1, 2
),
homes AS (
  SELECT rb.region_name, CAST(year(h.time) AS INTEGER) AS year, avg(h.benchmark_price) AS composite_price
  FROM h JOIN rb ON h.area = rb.alias WHERE h.property_type = 'Composite' GROUP BY 1, 2
),
keys AS (
  SELECT region_name, year FROM rent UNION SELECT region_name, year FROM stays UNION SELECT region_name, year FROM homes
)
SELECT k.region_name, k.year, rent.average_rent, rent.median_rent, stays.n_listings, stays.avg_nightly_price, homes.composite_price
FROM keys k LEFT JOIN rent USING (region_name, year) LEFT JOIN stays USING (region_name, year) LEFT JOIN homes USING (region_name, year)
