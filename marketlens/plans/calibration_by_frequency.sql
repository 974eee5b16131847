-- Predicted against actual holdout transactions per training frequency.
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
), likelihood AS (
    SELECT p.*,
           ln(exp(lgamma(1.204 + p.x) + lgamma(0.750 + p.n - p.x) - lgamma(1.204 + 0.750 + p.n)
                  - lgamma(1.204) - lgamma(0.750) + lgamma(1.204 + 0.750)
                  + lgamma(0.657) + lgamma(2.783 + p.n) - lgamma(0.657 + 2.783 + p.n)
                  - lgamma(0.657) - lgamma(2.783) + lgamma(0.657 + 2.783))
              + coalesce((SELECT sum(exp(lgamma(1.204 + p.x) + lgamma(0.750 + j - p.x) - lgamma(1.204 + 0.750 + j)
                                     - lgamma(1.204) - lgamma(0.750) + lgamma(1.204 + 0.750)
                                     + lgamma(0.657 + 1) + lgamma(2.783 + j) - lgamma(0.657 + 2.783 + 1 + j)
                                     - lgamma(0.657) - lgamma(2.783) + lgamma(0.657 + 2.783)))
                          FROM generate_series(p.tx, p.n - 1) s(j)), 0)) AS log_likelihood,
           lgamma(1.204 + p.x) + lgamma(0.750 + p.n - p.x) - lgamma(1.204 + 0.750 + p.n)
             - lgamma(1.204) - lgamma(0.750) + lgamma(1.204 + 0.750)
             + lgamma(2.783 + p.n) - lgamma(0.657 + 2.783 + p.n) - lgamma(2.783) + lgamma(0.657 + 2.783) AS log_s_n
    FROM pattern_counts p
), scores AS (
    SELECT l.x, l.tx, l.n, (SELECT sum(exp(l.log_s_n - l.log_likelihood) * (1.204 + l.x) / (1.204 + 0.750 + l.n)
                     * exp(lgamma(2.783 + l.n + k) - lgamma(2.783 + l.n) - lgamma(0.657 + 2.783 + l.n + k) + lgamma(0.657 + 2.783 + l.n)))
          FROM generate_series(1, 5) s(k)) AS ce FROM likelihood l
), actuals AS (
    SELECT user_id, x, tx, n, count(*) FILTER (WHERE role = 'holdout') AS holdout_transactions
    FROM split GROUP BY user_id, x, tx, n
)
SELECT a.x, count(*) AS n_users, CAST(sum(a.holdout_transactions) AS BIGINT) AS actual, sum(s.ce) AS predicted,
       sum(a.holdout_transactions) / count(*) AS actual_per_user, sum(s.ce) / count(*) AS predicted_per_user
FROM actuals a JOIN scores s ON a.x = s.x AND a.tx = s.tx AND a.n = s.n
GROUP BY a.x
