WITH {lake}, {lake_sessions_900}
SELECT * FROM sessions
