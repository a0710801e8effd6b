-- Rows, releases and matching regions per survey area name.
WITH bridge AS (
  SELECT DISTINCT region_name, unnest(string_split(aliases, ';')) AS alias
  FROM region_aliases WHERE source = 'survey'
),
per_area AS (
  SELECT area, count(*) AS n_rows, count(DISTINCT release) AS n_releases FROM rent_surveys GROUP BY area
)
SELECT p.area, p.n_rows, p.n_releases, coalesce(count(DISTINCT b.region_name), 0) AS n_regions
FROM per_area p LEFT JOIN bridge b ON p.area = b.alias
GROUP BY p.area, p.n_rows, p.n_releases
