SELECT date, monitor_id, camera_id, car, action_time, speed, road_id, area_id, count(*)::BIGINT AS copies
FROM passes GROUP BY ALL HAVING count(*) >= 2
