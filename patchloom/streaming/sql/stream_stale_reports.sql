-- Copies fetched within 14 days after a request for them.
SELECT request_id, doc_id, feed_id, doc_key, as_of, fetched_at
FROM requests JOIN bulletins USING (feed_id, doc_key)
WHERE fetched_at > as_of AND fetched_at <= as_of + INTERVAL 336 HOUR
