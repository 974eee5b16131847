-- Every ad-spend row with its month and spend rounded to cents.
SELECT CAST(date_trunc('month', spend_date) AS DATE) AS month,
       short_name,
       CAST(round(spend, 2) AS DECIMAL(18, 2)) AS spend
FROM ad_spend
