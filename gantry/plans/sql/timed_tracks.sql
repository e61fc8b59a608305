SELECT car, DATE '2026-03-30' AS date,
       list({'action_time': action_time, 'monitor_id': monitor_id} ORDER BY action_time, monitor_id, camera_id NULLS LAST) AS track
FROM passes WHERE car IS NOT NULL GROUP BY car
