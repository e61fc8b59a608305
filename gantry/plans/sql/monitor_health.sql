WITH r AS (
    SELECT monitor_id, list(camera_id) AS listed, count(*) AS n_listed FROM roster GROUP BY monitor_id
), s AS (
    SELECT monitor_id,
           coalesce(list(DISTINCT camera_id) FILTER (WHERE camera_id IS NOT NULL), []) AS seen,
           count(*) AS cnt
    FROM passes GROUP BY monitor_id
), j AS (
    SELECT r.monitor_id, r.listed, r.n_listed, coalesce(s.seen, []) AS seen, s.cnt,
           s.monitor_id IS NOT NULL AS has_passes,
           s.monitor_id IS NOT NULL AND len(coalesce(s.seen, [])) = r.n_listed AS is_normal
    FROM r LEFT JOIN s ON r.monitor_id = s.monitor_id
), health AS (
    SELECT monitor_id,
           CASE WHEN is_normal THEN 'normal' ELSE 'abnormal' END AS status,
           (CASE WHEN NOT has_passes THEN 0 WHEN is_normal THEN n_listed
                 ELSE len(list_filter(listed, lambda c: list_contains(seen, c))) END)::BIGINT AS normal_camera_count,
           (n_listed - CASE WHEN NOT has_passes THEN 0 WHEN is_normal THEN n_listed
                 ELSE len(list_filter(listed, lambda c: list_contains(seen, c))) END)::BIGINT AS abnormal_camera_count,
           CASE WHEN NOT has_passes THEN list_sort(list_distinct(listed))
                WHEN is_normal THEN []::VARCHAR[]
                ELSE list_sort(list_distinct(list_filter(listed, lambda c: NOT list_contains(seen, c)))) END AS missing_camera_ids,
           coalesce(cnt, 0)::BIGINT AS car_count
    FROM j
)
SELECT * FROM health
