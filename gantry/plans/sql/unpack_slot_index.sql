WITH toks AS (
    SELECT task_id, monitor_id, range_time,
           unnest(generate_series(1, len(string_split(cars, '|')))) AS position,
           unnest(string_split(cars, '|')) AS tok
    FROM range_time_cars WHERE cars IS NOT NULL
), parts AS (
    SELECT *, string_split(tok, '=') AS kv FROM toks
)
SELECT task_id, monitor_id, range_time, position::INTEGER AS position, kv[1] AS car,
       strptime(kv[2], '%Y-%m-%d %H:%M:%S') AS action_time
FROM parts
WHERE len(kv) = 2 AND length(kv[1]) > 0
  AND regexp_full_match(kv[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND try_strptime(kv[2], '%Y-%m-%d %H:%M:%S') IS NOT NULL
