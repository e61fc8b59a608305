WITH stored_tokens AS (
    SELECT task_id, monitor_id, range_time, unnest(string_split(coalesce(cars, ''), '|')) AS tok
    FROM range_time_cars WHERE task_id = 5
), good AS (
    SELECT task_id, monitor_id, range_time,
           CASE WHEN len(string_split(tok, '=')) = 2 AND length(string_split(tok, '=')[1]) > 0
                 AND regexp_full_match(string_split(tok, '=')[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 AND try_strptime(string_split(tok, '=')[2], '%Y-%m-%d %H:%M:%S') IS NOT NULL
                THEN tok END AS tok
    FROM stored_tokens
), fresh AS (
    SELECT monitor_id, car, max(action_time) AS action_time
    FROM passes WHERE car IS NOT NULL AND date BETWEEN DATE '2026-03-06' AND DATE '2026-03-15'
    GROUP BY ALL
), fresh_tokens AS (
    SELECT 5::BIGINT AS task_id, monitor_id,
           strftime(action_time, '%Y-%m-%d') || ' ' || printf('%02d:%02d', s // 60, s % 60) || '~'
               || strftime(action_time, '%Y-%m-%d') || ' ' || printf('%02d:%02d', (s + 5) // 60, (s + 5) % 60) AS range_time,
           car || '=' || strftime(action_time, '%Y-%m-%d %H:%M:%S') AS tok
    FROM (SELECT *, (hour(action_time) * 60 + minute(action_time)) // 5 * 5 AS s FROM fresh)
), merged AS (
    SELECT task_id, monitor_id, range_time,
           coalesce(array_to_string(list_sort(list(DISTINCT tok) FILTER (WHERE tok IS NOT NULL)), '|'), '') AS cars
    FROM (SELECT * FROM good UNION ALL SELECT * FROM fresh_tokens)
    GROUP BY ALL
)
SELECT * FROM merged
