-- Current profiles with whole-cell t/f text as true/false.
SELECT user_id, CASE name WHEN 't' THEN 'true' WHEN 'f' THEN 'false' ELSE name END AS name, CASE email WHEN 't' THEN 'true' WHEN 'f' THEN 'false' ELSE email END AS email, created_at_utc, CASE is_customer WHEN 't' THEN 'true' WHEN 'f' THEN 'false' ELSE is_customer END AS is_customer, n_purchases,
       last_purchase_utc, total_revenue, clv, cac, CASE persona WHEN 't' THEN 'true' WHEN 'f' THEN 'false' ELSE persona END AS persona, updated_at_utc, CASE key WHEN 't' THEN 'true' WHEN 'f' THEN 'false' ELSE key END AS key
FROM profiles_current
