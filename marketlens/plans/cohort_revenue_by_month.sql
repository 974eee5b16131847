-- Revenue and active customers of each cohort in each later month.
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
), cohorted AS (
    SELECT a.*, min(month) OVER (PARTITION BY user_id) AS cohort_month FROM activity a
)
SELECT cohort_month, month,
       CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
       count(*) AS n_active, CAST(sum(amount) AS DECIMAL(28, 2)) AS revenue
FROM cohorted GROUP BY cohort_month, month
