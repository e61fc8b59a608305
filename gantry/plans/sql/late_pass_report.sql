SELECT date, CAST(action_time AS DATE) AS action_day, count(*)::BIGINT AS passes
FROM passes WHERE date <> CAST(action_time AS DATE)
GROUP BY ALL
