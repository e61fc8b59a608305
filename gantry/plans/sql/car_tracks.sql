SELECT car,
       (list(date ORDER BY action_time, monitor_id, camera_id NULLS LAST, date))[-1] AS date,
       list(monitor_id ORDER BY action_time, monitor_id, camera_id NULLS LAST) AS track
FROM passes WHERE car IS NOT NULL GROUP BY car
