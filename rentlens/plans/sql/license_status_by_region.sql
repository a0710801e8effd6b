-- Licensed, exempt and unlicensed listings per region and run.
WITH r AS (SELECT DISTINCT id, scrape_id, neighbourhood_cleansed, trim(license) AS lic FROM listing_snapshots),
b AS (SELECT DISTINCT region_name, unnest(string_split(aliases, ';')) AS alias FROM region_aliases WHERE source = 'listing')
SELECT b.region_name, r.scrape_id, count(DISTINCT r.id) AS n_listings,
  count(DISTINCT CASE WHEN r.lic IS NOT NULL AND r.lic <> '' AND lower(r.lic) <> 'exempt' THEN r.id END) AS n_licensed,
  count(DISTINCT CASE WHEN lower(r.lic) = 'exempt' THEN r.id END) AS n_exempt,
  count(DISTINCT CASE WHEN r.lic IS NULL OR r.lic = '' THEN r.id END) AS n_missing
FROM r JOIN b ON r.neighbourhood_cleansed = b.alias GROUP BY 1, 2
