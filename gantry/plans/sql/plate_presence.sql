WITH s AS (
    SELECT car,
           min({'t': action_time, 'm': monitor_id, 'n': camera_id IS NULL, 'c': camera_id}) AS f,
           max({'t': action_time, 'm': monitor_id, 'n': camera_id IS NULL, 'c': camera_id}) AS l,
           count(*)::BIGINT AS passes, count(DISTINCT monitor_id)::BIGINT AS monitors
    FROM passes WHERE car IS NOT NULL GROUP BY car
)
SELECT car, f.t AS first_seen, f.m AS first_monitor_id, l.t AS last_seen, l.m AS last_monitor_id, passes, monitors
FROM s
