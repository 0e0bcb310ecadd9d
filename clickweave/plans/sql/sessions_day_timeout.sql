WITH {events}, {sessions_86400}
SELECT * FROM sessions
