-- Each order with its user's first-touch source and UTC month.
SELECT o.order_id, o.user_id,
       CAST(date_trunc('month', o.submitted_at_utc AT TIME ZONE 'UTC') AS DATE) AS month,
       o.amount, o.status,
       m.first_touch_source AS source
FROM shop_orders o
LEFT JOIN members m ON o.user_id = m.user_id
