-- Mean price per quarter, overall and for entire homes; 0.0 when there is none.
WITH c AS (
  SELECT CAST(date_trunc('quarter', last_scraped) AS DATE) AS snapshot, room_type,
    TRY_CAST(trunc(TRY_CAST(regexp_replace(coalesce(price, 'Null'), '[$,\s]', '', 'g') AS DECIMAL(38, 10))) AS INTEGER) AS price
  FROM listing_snapshots
)
SELECT snapshot, coalesce(avg(price), 0.0) AS avg_price,
  coalesce(avg(price) FILTER (WHERE contains(room_type, 'Entire')), 0.0) AS avg_price_entire
FROM c GROUP BY snapshot
