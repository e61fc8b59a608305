SELECT coalesce(strftime(date, '%Y-%m-%d'), '') || chr(9) || coalesce(monitor_id, '') || chr(9)
       || coalesce(camera_id, '') || chr(9) || coalesce(car, '') || chr(9)
       || coalesce(strftime(action_time, '%Y-%m-%d %H:%M:%S'), '') || chr(9)
       || coalesce(CAST(speed AS VARCHAR), '') || chr(9) || coalesce(road_id, '') || chr(9)
       || coalesce(area_id, '') AS line
FROM passes
