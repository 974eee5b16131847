-- Cohort month, active months and first-month amount per customer.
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
SELECT a.user_id, c.cohort_month, c.n_active_months, a.amount AS first_amount
FROM activity a
JOIN (SELECT user_id, min(month) AS cohort_month, count(*) AS n_active_months FROM activity GROUP BY user_id) c
  ON a.user_id = c.user_id AND a.month = c.cohort_month
