SELECT car, monitor_id, action_time,
       strftime(action_time, '%Y-%m-%d_%H') AS date_hour,
       strftime(action_time, '%Y-%m-%d') AS day,
       strftime(action_time, '%Y-%m-%d %H:%M:%S') AS second,
       strftime(action_time, '%Y%m%d') AS date_key,
       strftime(action_time, '%Y%m%d%H%M') AS minute_key,
       strftime(action_time, '%Y-%m-%d') || ' ' || printf('%02d:%02d', s // 60, s % 60) || '~'
           || strftime(action_time, '%Y-%m-%d') || ' ' || printf('%02d:%02d', (s + 5) // 60, (s + 5) % 60) AS range_time
FROM (SELECT *, (hour(action_time) * 60 + minute(action_time)) // 5 * 5 AS s FROM passes)
