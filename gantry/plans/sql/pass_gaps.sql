SELECT car, action_time, monitor_id, camera_id,
       lag(monitor_id) OVER w AS prev_monitor_id,
       ((epoch_us(action_time) - epoch_us(lag(action_time) OVER w)) // 1000000)::BIGINT AS gap_seconds
FROM passes WHERE car IS NOT NULL
WINDOW w AS (PARTITION BY car ORDER BY action_time, monitor_id, camera_id NULLS LAST)
