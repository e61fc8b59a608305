SELECT monitor_id, date_trunc('hour', action_time) AS hour_start, count(*)::BIGINT AS passes,
       count(DISTINCT car)::BIGINT AS cars, avg(speed) FILTER (WHERE speed >= 0) AS mean_speed
FROM passes GROUP BY ALL
