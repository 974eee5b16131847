-- The export read back equals the current snapshot.
SELECT * FROM profiles_current
