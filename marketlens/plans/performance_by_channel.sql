-- Monthly KPIs per channel for 2022-01 .. 2024-12; users reach channels through their source label.
WITH months AS (
    SELECT CAST(m AS DATE) AS month
    FROM range(TIMESTAMP '2022-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH) t(m)
), pairs AS (
    SELECT DISTINCT label AS source, channel FROM source_map
), scaffold AS (
    SELECT months.month, c.channel FROM months, (SELECT DISTINCT channel FROM pairs) c
), spend AS (
    SELECT CAST(date_trunc('month', s.spend_date) AS DATE) AS month, m.channel, sum(round(s.spend, 2)) AS spend
    FROM ad_spend s LEFT JOIN source_map m ON s.short_name = m.short_name
    GROUP BY 1, 2
), regs AS (
    SELECT CAST(date_trunc('month', registered_at_utc AT TIME ZONE 'UTC') AS DATE) AS month,
           first_touch_source AS source, count(*) AS n
    FROM members GROUP BY 1, 2
), first_received AS (
    SELECT user_id, min(CASE WHEN status = 'received' THEN submitted_at_utc END) AS first_at
    FROM shop_orders GROUP BY user_id
), flagged AS (
    SELECT o.user_id, o.amount, o.status,
           CASE WHEN f.first_at IS NOT NULL THEN o.submitted_at_utc = f.first_at END AS is_first,
           CAST(date_trunc('month', o.submitted_at_utc AT TIME ZONE 'UTC') AS DATE) AS month,
           m.first_touch_source AS source
    FROM shop_orders o
    LEFT JOIN first_received f ON o.user_id IS NOT DISTINCT FROM f.user_id
    LEFT JOIN members m ON o.user_id = m.user_id
), by_source AS (
    SELECT month, source,
           count(CASE WHEN is_first AND user_id IS NOT NULL THEN 1 END) AS new_customers,
           sum(CASE WHEN status = 'received' THEN amount END) AS revenue
    FROM flagged GROUP BY month, source
), by_channel AS (
    SELECT coalesce(r.month, b.month) AS month, p.channel,
           sum(r.n) AS regs, sum(b.new_customers) AS new_customers, sum(b.revenue) AS revenue
    FROM regs r
    FULL JOIN by_source b ON r.month = b.month AND r.source = b.source
    JOIN pairs p ON p.source = coalesce(r.source, b.source)
    GROUP BY 1, 2
)
SELECT s.month, s.channel,
       CAST(sp.spend AS DOUBLE) AS spend,
       CAST(coalesce(c.regs, 0) AS BIGINT) AS n_registrations,
       CAST(coalesce(c.new_customers, 0) AS BIGINT) AS n_new_customers,
       CAST(coalesce(c.revenue, 0) AS DOUBLE) AS revenue,
       CASE WHEN c.new_customers <> 0 THEN CAST(sp.spend AS DOUBLE) / c.new_customers END AS cac,
       CASE WHEN sp.spend <> 0 THEN CAST(coalesce(c.revenue, 0) AS DOUBLE) / CAST(sp.spend AS DOUBLE) END AS roas
FROM scaffold s
LEFT JOIN spend sp ON s.month = sp.month AND s.channel = sp.channel
LEFT JOIN by_channel c ON s.month = c.month AND s.channel = c.channel
ORDER BY s.month, s.channel
