-- Each year's credited researchers, ranked.
SELECT *, rank() OVER (PARTITION BY credit_year ORDER BY cves DESC)::INT AS place
FROM (
    SELECT
        year(month_start)::INT AS credit_year, lower(trim(credit.Name, ' ')) AS researcher,
        count(DISTINCT cve) AS cves, count(DISTINCT feed_id) AS feeds
    FROM (SELECT *, unnest(e.Acknowledgments) AS credit FROM entries JOIN months USING (doc_key))
    WHERE is_current AND cve IS NOT NULL AND researcher NOT IN ('', 'anonymous')
    GROUP BY ALL
)
