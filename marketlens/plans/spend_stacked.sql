-- Every ad-spend row labelled by exact short name; unmapped rows keep NULL labels.
SELECT CAST(date_trunc('month', s.spend_date) AS DATE) AS month,
       s.short_name,
       m.label AS source,
       m.channel,
       CAST(round(s.spend, 2) AS DECIMAL(18, 2)) AS spend
FROM ad_spend s
LEFT JOIN source_map m ON s.short_name = m.short_name
