-- Quarterly price lines per listing neighbourhood name.
WITH c AS (
  SELECT coalesce(neighbourhood_cleansed, 'Null') AS neighbourhood_cleansed,
    CAST(date_trunc('quarter', last_scraped) AS DATE) AS snapshot, room_type,
    TRY_CAST(trunc(TRY_CAST(regexp_replace(price, '[$,\s]', '', 'g') AS DECIMAL(38, 10))) AS INTEGER) AS price
  FROM listing_snapshots
)
SELECT neighbourhood_cleansed, snapshot, count(*) AS n_rows, coalesce(avg(price), 0.0) AS avg_price,
  coalesce(avg(price) FILTER (WHERE contains(room_type, 'Entire')), 0.0) AS avg_price_entire
FROM c GROUP BY 1, 2
