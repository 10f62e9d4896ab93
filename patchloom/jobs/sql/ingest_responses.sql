-- The verdict on each download attempt.
SELECT
    fetch_id, feed_id, doc_key, outcome,
    if(outcome = 'accepted', json_array_length(document, '$.Vulnerability'), NULL)::BIGINT AS entries
FROM judged_responses
