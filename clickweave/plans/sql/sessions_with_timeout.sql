WITH {events}, {sessions_900}
SELECT * FROM sessions
