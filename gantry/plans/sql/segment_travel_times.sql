WITH g AS (
    SELECT monitor_id, lag(monitor_id) OVER w AS prev_monitor_id,
           (epoch_us(action_time) - epoch_us(lag(action_time) OVER w)) // 1000000 AS gap_seconds
    FROM passes WHERE car IS NOT NULL
    WINDOW w AS (PARTITION BY car ORDER BY action_time, monitor_id, camera_id NULLS LAST)
)
SELECT prev_monitor_id AS from_monitor_id, monitor_id AS to_monitor_id, count(*)::BIGINT AS trips,
       avg(gap_seconds) AS mean_seconds, min(gap_seconds)::BIGINT AS min_seconds, max(gap_seconds)::BIGINT AS max_seconds
FROM g
WHERE prev_monitor_id IS NOT NULL AND prev_monitor_id <> monitor_id AND gap_seconds <= 3600
GROUP BY ALL
