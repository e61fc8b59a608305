SELECT p.area_id, a.area_name, p.road_id, p.monitor_id, p.car
FROM passes p JOIN areas a ON p.area_id = a.area_id
