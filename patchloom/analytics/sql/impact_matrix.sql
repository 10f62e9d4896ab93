-- Distinct CVEs per product and kind of impact.
SELECT
    feed_id, product_id,
    count(DISTINCT cve) FILTER (impact = 'code execution') AS code_execution,
    count(DISTINCT cve) FILTER (impact = 'privilege escalation') AS privilege_escalation,
    count(DISTINCT cve) FILTER (impact = 'data exposure') AS data_exposure,
    count(DISTINCT cve) FILTER (impact = 'service denial') AS service_denial,
    count(DISTINCT cve) FILTER (impact = 'spoofing') AS spoofing,
    count(DISTINCT cve) FILTER (impact = 'protection bypass') AS protection_bypass,
    count(DISTINCT cve) FILTER (impact = 'tampering') AS tampering,
    count(DISTINCT cve) FILTER (impact IS NULL OR impact NOT IN (
        'code execution', 'privilege escalation', 'data exposure', 'service denial', 'spoofing', 'protection bypass',
        'tampering'
    )) AS other_impact,
    count(DISTINCT cve) AS cves
FROM (SELECT *, lower(trim(r.Description.Value, ' ')) AS impact FROM threat_listings)
WHERE is_current AND r.Type = 0 AND cve IS NOT NULL AND product_id IS NOT NULL
GROUP BY ALL
