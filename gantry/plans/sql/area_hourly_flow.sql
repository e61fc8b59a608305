SELECT a.area_name, date_trunc('hour', p.action_time) AS hour_start, count(*)::BIGINT AS passes,
       count(DISTINCT p.car)::BIGINT AS cars
FROM passes p JOIN areas a ON p.area_id = a.area_id
GROUP BY ALL
