SELECT 1::BIGINT AS task_id,
       strftime((list(date ORDER BY action_time, monitor_id, camera_id NULLS LAST, date))[-1], '%Y-%m-%d') AS date,
       car,
       array_to_string(list(monitor_id ORDER BY action_time, monitor_id, camera_id NULLS LAST), ',') AS track
FROM passes WHERE car IS NOT NULL GROUP BY car
