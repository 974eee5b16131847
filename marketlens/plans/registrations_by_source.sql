-- Members per UTC registration month and first-touch source as given.
SELECT CAST(date_trunc('month', registered_at_utc AT TIME ZONE 'UTC') AS DATE) AS month,
       first_touch_source AS source,
       count(*) AS n_registrations
FROM members
GROUP BY 1, 2
