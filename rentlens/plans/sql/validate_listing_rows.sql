-- One row per listing row and failed check.
WITH known AS (
  SELECT DISTINCT unnest(string_split(aliases, ';')) AS alias FROM region_aliases WHERE source = 'listing'
),
c AS (
  SELECT s.id, s.scrape_id, s.last_scraped,
    [CASE WHEN s.price IS NOT NULL AND TRY_CAST(trunc(TRY_CAST(regexp_replace(s.price, '[$,\s]', '', 'g') AS DECIMAL(38, 10))) AS INTEGER) IS NULL THEN 'bad_price' END,
     CASE WHEN s.latitude IS NULL OR s.longitude IS NULL THEN 'no_coordinates' END,
     CASE WHEN coalesce(s.review_scores_rating NOT BETWEEN 0 AND 5, false) OR coalesce(s.review_scores_accuracy NOT BETWEEN 0 AND 5, false)
            OR coalesce(s.review_scores_cleanliness NOT BETWEEN 0 AND 5, false) OR coalesce(s.review_scores_checkin NOT BETWEEN 0 AND 5, false)
            OR coalesce(s.review_scores_communication NOT BETWEEN 0 AND 5, false) OR coalesce(s.review_scores_location NOT BETWEEN 0 AND 5, false)
            OR coalesce(s.review_scores_value NOT BETWEEN 0 AND 5, false) THEN 'score_out_of_range' END,
     CASE WHEN NOT EXISTS (SELECT 1 FROM known k WHERE k.alias = s.neighbourhood_cleansed) THEN 'unknown_neighbourhood' END] AS reasons
  FROM listing_snapshots s
)
SELECT id, scrape_id, last_scraped, reason FROM (SELECT id, scrape_id, last_scraped, unnest(reasons) AS reason FROM c)
WHERE reason IS NOT NULL
