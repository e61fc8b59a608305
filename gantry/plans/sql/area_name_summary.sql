WITH s AS (
    SELECT monitor_id,
           (max({'t': action_time, 'a': area_id}) FILTER (WHERE area_id IS NOT NULL)).a AS area_id,
           len(coalesce(list(DISTINCT camera_id) FILTER (WHERE camera_id IS NOT NULL), []))::BIGINT AS camera_count,
           count(*)::BIGINT AS car_count
    FROM passes GROUP BY monitor_id
)
SELECT s.monitor_id, s.area_id, a.area_name, s.camera_count, s.car_count
FROM s JOIN areas a ON s.area_id = a.area_id
WHERE a.area_name = 'Riverbend'
