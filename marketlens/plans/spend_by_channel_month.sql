-- Monthly spend and stacked rows per channel, unmapped spend under NULL.
SELECT CAST(date_trunc('month', s.spend_date) AS DATE) AS month,
       m.channel,
       CAST(sum(round(s.spend, 2)) AS DECIMAL(28, 2)) AS spend,
       count(*) AS n_rows
FROM ad_spend s
LEFT JOIN source_map m ON s.short_name = m.short_name
GROUP BY 1, 2
