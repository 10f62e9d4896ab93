-- Updates per feed and UTC date of publication.
SELECT
    feed_id, make_timestamp(epoch_us(published_at))::DATE AS published_on, count(*) AS updates,
    count(*) FILTER (change_type = 'withdraw') AS withdrawals, count(*) FILTER (score >= 9) AS critical_updates,
    count(*) FILTER (received_at > published_at + INTERVAL 24 HOUR) AS late_updates
FROM updates
GROUP BY ALL
