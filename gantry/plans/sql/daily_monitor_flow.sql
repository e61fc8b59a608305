SELECT date, monitor_id, count(*)::BIGINT AS passes, count(DISTINCT car)::BIGINT AS cars,
       count(*) FILTER (WHERE speed >= 0 AND speed < 60)::BIGINT AS low,
       count(*) FILTER (WHERE speed >= 60 AND speed < 90)::BIGINT AS normal,
       count(*) FILTER (WHERE speed >= 90 AND speed < 120)::BIGINT AS medium,
       count(*) FILTER (WHERE speed >= 120)::BIGINT AS high
FROM passes GROUP BY ALL
