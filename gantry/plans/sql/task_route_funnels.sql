WITH params AS (
    SELECT task_id,
           try_strptime(json_extract_string(task_param, '$.startDate[0]'), '%Y-%m-%d')::DATE AS s,
           try_strptime(json_extract_string(task_param, '$.endDate[0]'), '%Y-%m-%d')::DATE AS e,
           list_filter(string_split(json_extract_string(task_param, '$.roadFlow[0]'), ','), lambda x: x <> '') AS route
    FROM tasks WHERE coalesce(json_valid(task_param), false)
), routes AS (
    SELECT * FROM params WHERE s IS NOT NULL AND e IS NOT NULL AND s <= e AND len(route) > 0
), ahead AS (
    SELECT r.task_id,
           list_value(p.monitor_id, lead(p.monitor_id, 1) OVER w, lead(p.monitor_id, 2) OVER w, lead(p.monitor_id, 3) OVER w,
                      lead(p.monitor_id, 4) OVER w, lead(p.monitor_id, 5) OVER w, lead(p.monitor_id, 6) OVER w,
                      lead(p.monitor_id, 7) OVER w) AS m
    FROM routes r JOIN passes p ON p.date BETWEEN r.s AND r.e
    WHERE p.car IS NOT NULL
    WINDOW w AS (PARTITION BY r.task_id, p.car ORDER BY p.action_time, p.monitor_id, p.camera_id NULLS LAST)
), steps AS (
    SELECT task_id, route, unnest(generate_series(1, len(route))) AS step FROM routes
)
SELECT st.task_id, st.step::INTEGER AS step, array_to_string(list_slice(st.route, 1, st.step), ',') AS prefix,
       count(a.task_id)::BIGINT AS count
FROM steps st LEFT JOIN ahead a
  ON a.task_id = st.task_id AND list_slice(a.m, 1, st.step) = list_slice(st.route, 1, st.step)
GROUP BY st.task_id, st.step, st.route
