SELECT monitor_id,
       (max({'t': action_time, 'a': area_id}) FILTER (WHERE area_id IS NOT NULL)).a AS area_id,
       coalesce(list_sort(list(DISTINCT camera_id) FILTER (WHERE camera_id IS NOT NULL)), []) AS camera_ids,
       len(coalesce(list(DISTINCT camera_id) FILTER (WHERE camera_id IS NOT NULL), []))::BIGINT AS camera_count,
       count(*)::BIGINT AS car_count
FROM passes GROUP BY monitor_id
