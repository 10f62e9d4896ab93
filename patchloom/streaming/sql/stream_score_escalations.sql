-- Updates that score higher than the one before them.
SELECT
    update_id, feed_id, cve, lag(update_id) OVER by_time AS previous_update_id, lag(score) OVER by_time AS old_score,
    score AS new_score, old_score < 9 AND new_score >= 9 AS became_critical
FROM updates
WHERE cve IS NOT NULL AND score IS NOT NULL AND change_type <> 'withdraw'
WINDOW by_time AS (PARTITION BY feed_id, cve ORDER BY published_at, update_id)
QUALIFY new_score > old_score
