WITH task AS (
    SELECT try_strptime(json_extract_string(task_param, '$.startDate[0]'), '%Y-%m-%d')::DATE AS s,
           try_strptime(json_extract_string(task_param, '$.endDate[0]'), '%Y-%m-%d')::DATE AS e
    FROM tasks WHERE task_id = 1
), scoped AS (
    SELECT p.* FROM passes p JOIN task ON p.date BETWEEN task.s AND task.e
), r AS (
    SELECT monitor_id, list(camera_id) AS listed, count(*) AS n_listed FROM roster GROUP BY monitor_id
), s AS (
    SELECT monitor_id, coalesce(list(DISTINCT camera_id) FILTER (WHERE camera_id IS NOT NULL), []) AS seen
    FROM scoped GROUP BY monitor_id
), j AS (
    SELECT r.monitor_id, r.listed, r.n_listed, coalesce(s.seen, []) AS seen,
           s.monitor_id IS NOT NULL AS has_passes,
           s.monitor_id IS NOT NULL AND len(coalesce(s.seen, [])) = r.n_listed AS is_normal
    FROM r LEFT JOIN s ON r.monitor_id = s.monitor_id
), health AS (
    SELECT monitor_id, is_normal, n_listed,
           CASE WHEN NOT has_passes THEN 0 WHEN is_normal THEN n_listed
                ELSE len(list_filter(listed, lambda c: list_contains(seen, c))) END AS normal_cams,
           CASE WHEN NOT has_passes THEN list_sort(list_distinct(listed))
                WHEN is_normal THEN []::VARCHAR[]
                ELSE list_sort(list_distinct(list_filter(listed, lambda c: NOT list_contains(seen, c)))) END AS missing
    FROM j
)
SELECT 1::BIGINT AS task_id,
       (count(*) FILTER (WHERE is_normal))::BIGINT AS normal_monitor_count,
       coalesce(sum(normal_cams), 0)::BIGINT AS normal_camera_count,
       (count(*) FILTER (WHERE NOT is_normal))::BIGINT AS abnormal_monitor_count,
       coalesce(sum(n_listed - normal_cams), 0)::BIGINT AS abnormal_camera_count,
       coalesce(string_agg(monitor_id || ':' || array_to_string(missing, ','), '~' ORDER BY monitor_id)
                FILTER (WHERE NOT is_normal), '') AS abnormal_monitor_camera_infos
FROM health
