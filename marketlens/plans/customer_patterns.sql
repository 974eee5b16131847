-- Frequency, recency and opportunities per customer over the full history.
WITH orders AS (
    SELECT order_id, max(user_id) AS user_id, min(ordered_at_pt) AS ordered_at_pt, max(amount) AS amount
    FROM shop_orders
    WHERE status = 'received'
    GROUP BY order_id
    HAVING max(user_id) IS NOT NULL
), activity AS (
    SELECT user_id, CAST(date_trunc('month', ordered_at_pt) AS DATE) AS month,
           CAST(sum(amount) AS DECIMAL(28, 2)) AS amount, count(*) AS n_orders
    FROM orders
    GROUP BY 1, 2
), periods AS (
    SELECT month, CAST(row_number() OVER (ORDER BY month) AS INTEGER) AS period
    FROM (SELECT DISTINCT month FROM activity) m
)
SELECT a.user_id, min(a.month) AS cohort_month,
       CAST(count(*) - 1 AS INTEGER) AS x,
       CAST(max(p.period) - min(p.period) AS INTEGER) AS tx,
       CAST((SELECT max(period) FROM periods) - min(p.period) AS INTEGER) AS n,
       concat_ws('_', count(*) - 1, max(p.period) - min(p.period), (SELECT max(period) FROM periods) - min(p.period)) AS pattern_key
FROM activity a JOIN periods p ON a.month = p.month
GROUP BY a.user_id
