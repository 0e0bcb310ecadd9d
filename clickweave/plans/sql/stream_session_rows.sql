WITH {events}, {replay},
kept_markers AS (
    SELECT replay.* FROM replay JOIN wm_sessions USING (batch_start)
    WHERE event_type IN ('session_start', 'session_end') AND user_id IS NOT NULL AND event_time IS NOT NULL
      AND NOT coalesce(event_time <= prev_wm, false)
),
{kept_sessions_900}
SELECT * FROM sessions
