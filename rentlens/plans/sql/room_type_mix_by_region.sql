-- Distinct listings per region, run and room type.
WITH b AS (SELECT DISTINCT region_name, unnest(string_split(aliases, ';')) AS alias FROM region_aliases WHERE source = 'listing')
SELECT b.region_name, r.scrape_id, r.room_type, count(DISTINCT r.id) AS n_listings
FROM listing_snapshots r JOIN b ON r.neighbourhood_cleansed = b.alias GROUP BY 1, 2, 3
