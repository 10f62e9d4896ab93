-- Every month of each product's span, counted directly.
WITH
hits AS (
    SELECT DISTINCT feed_id, product_id, cve, month_start FROM affected JOIN months USING (doc_key) WHERE is_current
),
calendar AS (
    SELECT
        feed_id, product_id,
        unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS day
    FROM hits
    GROUP BY feed_id, product_id
),
counted AS (
    SELECT
        feed_id, product_id, day, count(*) FILTER (month_start = day) AS cves,
        count(DISTINCT cve) FILTER (month_start <= day) AS cves_to_date
    FROM calendar JOIN hits USING (feed_id, product_id)
    GROUP BY ALL
)
SELECT
    feed_id, product_id, day AS month_start, cves, cves - lag(cves) OVER by_month AS cves_change,
    avg(cves) OVER (by_month ROWS 2 PRECEDING) AS mean_3m, cves_to_date
FROM counted
WINDOW by_month AS (PARTITION BY feed_id, product_id ORDER BY day)
