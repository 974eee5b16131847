-- Monthly spend per reporting source label, unmapped spend under NULL.
SELECT CAST(date_trunc('month', s.spend_date) AS DATE) AS month,
       m.label AS source,
       CAST(sum(round(s.spend, 2)) AS DECIMAL(28, 2)) AS spend
FROM ad_spend s
LEFT JOIN source_map m ON s.short_name = m.short_name
GROUP BY 1, 2
