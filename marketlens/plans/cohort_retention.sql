-- Share of each cohort active k months after acquisition, every k up to the last month.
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
), cells AS (
    SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, count(*) AS n_active
    FROM cohorted GROUP BY 1, 2
), grid AS (
    SELECT c.cohort_month, c.n_active AS cohort_size, CAST(k AS INTEGER) AS months_since
    FROM cells c, generate_series(0, date_diff('month', c.cohort_month, (SELECT max(month) FROM activity))) s(k)
    WHERE c.months_since = 0
)
SELECT g.cohort_month, g.months_since, g.cohort_size, coalesce(c.n_active, 0) AS n_active,
       coalesce(c.n_active, 0) / g.cohort_size AS retention
FROM grid g LEFT JOIN cells c ON g.cohort_month = c.cohort_month AND g.months_since = c.months_since
