-- The month that each request asks for.
SELECT request_id, doc_key FROM requests
