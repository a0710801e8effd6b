-- Listings, mean availability and reviews in the last year per region and run.
WITH r AS (SELECT DISTINCT id, scrape_id, neighbourhood_cleansed, availability_365, number_of_reviews_ltm FROM listing_snapshots),
b AS (SELECT DISTINCT region_name, unnest(string_split(aliases, ';')) AS alias FROM region_aliases WHERE source = 'listing')
SELECT b.region_name, r.scrape_id, count(DISTINCT r.id) AS n_listings, avg(r.availability_365) AS mean_availability_365,
  CAST(sum(coalesce(r.number_of_reviews_ltm, 0)) AS BIGINT) AS reviews_ltm
FROM r JOIN b ON r.neighbourhood_cleansed = b.alias GROUP BY 1, 2
