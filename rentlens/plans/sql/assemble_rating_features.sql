-- Feature rows and label of the 2023-09-06 reviewed, priced listing rows.
WITH c AS (
  SELECT id, scrape_id, coalesce(room_type, 'Null') AS room_type,
    coalesce(review_scores_accuracy, -1.0) AS review_scores_accuracy, coalesce(review_scores_cleanliness, -1.0) AS review_scores_cleanliness,
    coalesce(review_scores_checkin, -1.0) AS review_scores_checkin, coalesce(review_scores_communication, -1.0) AS review_scores_communication,
    coalesce(review_scores_location, -1.0) AS review_scores_location, coalesce(review_scores_value, -1.0) AS review_scores_value,
    CAST(TRY_CAST(trunc(TRY_CAST(regexp_replace(price, '[$,\s]', '', 'g') AS DECIMAL(38, 10))) AS INTEGER) AS DOUBLE) AS price,
    coalesce(review_scores_rating, -1.0) AS label
  FROM listing_snapshots WHERE last_scraped = DATE '2023-09-06' AND number_of_reviews > 0
),
e AS (SELECT * FROM c WHERE price IS NOT NULL),
idx AS (
  SELECT room_type, CAST(row_number() OVER (ORDER BY room_type COLLATE "binary" DESC) - 1 AS DOUBLE) AS room_type_i
  FROM (SELECT DISTINCT room_type FROM e)
)
SELECT e.id, e.scrape_id, idx.room_type_i, e.review_scores_accuracy, e.review_scores_cleanliness, e.review_scores_checkin,
  e.review_scores_communication, e.review_scores_location, e.review_scores_value, e.price, e.label
FROM e JOIN idx USING (room_type)
