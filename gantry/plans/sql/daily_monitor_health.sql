WITH r AS (
    SELECT monitor_id, list(camera_id) AS listed, count(*) AS n_listed FROM roster GROUP BY monitor_id
), days AS (
    SELECT DISTINCT date FROM passes
), s AS (
    SELECT date, monitor_id,
           coalesce(list(DISTINCT camera_id) FILTER (WHERE camera_id IS NOT NULL), []) AS seen
    FROM passes GROUP BY ALL
), j AS (
    SELECT d.date, r.monitor_id, r.listed, r.n_listed, coalesce(s.seen, []) AS seen,
           s.monitor_id IS NOT NULL AS has_passes,
           s.monitor_id IS NOT NULL AND len(coalesce(s.seen, [])) = r.n_listed AS is_normal
    FROM days d CROSS JOIN r LEFT JOIN s ON s.date = d.date AND s.monitor_id = r.monitor_id
), health AS (
    SELECT date, is_normal, n_listed,
           CASE WHEN NOT has_passes THEN 0 WHEN is_normal THEN n_listed
                ELSE len(list_filter(listed, lambda c: list_contains(seen, c))) END AS normal_cams
    FROM j
)
SELECT d.date,
       (count(*) FILTER (WHERE is_normal))::BIGINT AS normal_monitor_count,
       coalesce(sum(normal_cams), 0)::BIGINT AS normal_camera_count,
       (count(h.date) - count(*) FILTER (WHERE is_normal))::BIGINT AS abnormal_monitor_count,
       coalesce(sum(n_listed - normal_cams), 0)::BIGINT AS abnormal_camera_count
FROM days d LEFT JOIN health h ON h.date = d.date
GROUP BY d.date
