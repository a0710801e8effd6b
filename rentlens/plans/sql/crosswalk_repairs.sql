WITH names AS (
  SELECT 'survey' AS source, area AS name FROM rent_surveys
  UNION ALL
  SELECT 'listing', neighbourhood_cleansed FROM listing_snapshots
  UNION ALL
  SELECT 'report', nullif(c1, '') FROM price_reports WHERE c10 IS NOT NULL AND c10 <> ''
),
counted AS (
  SELECT source, name, lower(trim(name, E' \t\r\n')) AS folded, count(*) AS n_rows
  FROM names
  WHERE trim(name, E' \t\r\n') <> ''
  GROUP BY source, name
),
bridge AS (
  SELECT DISTINCT source, region_name, unnest(string_split(aliases, ';')) AS alias
  FROM region_aliases
)
SELECT c.source, c.name, b.region_name, b.alias, c.n_rows
FROM counted c
JOIN bridge b ON b.source = c.source AND lower(trim(b.alias, E' \t\r\n')) = c.folded
WHERE NOT EXISTS (SELECT 1 FROM bridge e WHERE e.source = c.source AND e.alias = c.name)
