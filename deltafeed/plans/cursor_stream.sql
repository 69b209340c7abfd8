-- Final cursor table of the receipt stream: feed cursors over all receipts.
WITH s AS (SELECT DISTINCT source FROM sync_receipts),
f AS (SELECT * FROM (VALUES ('data', TIMESTAMP '2021-01-01 00:00:00'), ('meta', TIMESTAMP '2000-01-01 00:00:00')) t(feed, dflt)),
m AS (
  SELECT source, feed, max(max_updated_at) AS c FROM sync_receipts
  WHERE status = 'ok' AND feed IN ('data', 'meta') GROUP BY source, feed
)
SELECT s.source, f.feed, coalesce(m.c, f.dflt) AS cursor, m.c IS NULL AS is_default
FROM s CROSS JOIN f LEFT JOIN m ON m.source = s.source AND m.feed = f.feed;
