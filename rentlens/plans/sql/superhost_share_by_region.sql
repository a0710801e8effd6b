-- Share of listings run by superhosts per region and run.
WITH b AS (SELECT DISTINCT region_name, unnest(string_split(aliases, ';')) AS alias FROM region_aliases WHERE source = 'listing')
SELECT b.region_name, r.scrape_id, count(DISTINCT r.id) AS n_listings,
  count(DISTINCT CASE WHEN r.host_is_superhost = 't' THEN r.id END) AS n_superhost,
  count(DISTINCT CASE WHEN r.host_is_superhost = 't' THEN r.id END) / count(DISTINCT r.id) AS share
FROM listing_snapshots r JOIN b ON r.neighbourhood_cleansed = b.alias GROUP BY 1, 2
