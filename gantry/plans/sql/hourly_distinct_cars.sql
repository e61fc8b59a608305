SELECT CAST(action_time AS DATE) AS day, hour(action_time)::INTEGER AS hour, count(DISTINCT car)::BIGINT AS cars
FROM passes WHERE car IS NOT NULL GROUP BY ALL
