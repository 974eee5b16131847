-- Holdout revenue per holdout month from training customers.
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
), roles AS (
    SELECT month, period,
           CASE WHEN period = (SELECT max(period) FROM periods) THEN 'excluded'
                WHEN period >= (SELECT max(period) FROM periods) - 5 THEN 'holdout'
                WHEN month >= DATE '2022-01-01' THEN 'train'
                ELSE 'excluded' END AS role
    FROM periods
), train_months AS (
    SELECT month, row_number() OVER (ORDER BY month) AS train_period FROM roles WHERE role = 'train'
), eligible AS (
    SELECT month FROM train_months WHERE train_period < (SELECT max(train_period) FROM train_months)
), cohorts AS (
    SELECT user_id, min(month) AS cohort_month FROM activity GROUP BY user_id
), patterns AS (
    SELECT a.user_id,
           CAST(count(t.train_period) - 1 AS INTEGER) AS x,
           CAST(max(t.train_period) - min(t.train_period) AS INTEGER) AS tx,
           CAST((SELECT max(train_period) FROM train_months) - min(t.train_period) AS INTEGER) AS n
    FROM activity a
    JOIN cohorts c ON a.user_id = c.user_id AND c.cohort_month IN (SELECT month FROM eligible)
    LEFT JOIN train_months t ON a.month = t.month
    GROUP BY a.user_id
), split AS (
    SELECT a.user_id, a.month, r.role, a.amount, p.x, p.tx, p.n
    FROM activity a
    JOIN patterns p ON a.user_id = p.user_id
    JOIN roles r ON a.month = r.month
    WHERE r.role IN ('train', 'holdout')
), pattern_counts AS (
    SELECT x, tx, n, count(*) AS count FROM patterns GROUP BY x, tx, n
)
SELECT r.month, CAST(coalesce(sum(s.amount), 0) AS DECIMAL(28, 2)) AS rev_actual
FROM roles r LEFT JOIN split s ON s.month = r.month AND s.role = 'holdout'
WHERE r.role = 'holdout'
GROUP BY r.month
