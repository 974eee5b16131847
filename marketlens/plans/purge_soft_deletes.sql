-- Members without the rows flagged as soft-deleted (a NULL flag keeps the row).
SELECT user_id, registered_at_utc, first_touch_source, _soft_deleted
FROM members
WHERE NOT coalesce(_soft_deleted, false)
