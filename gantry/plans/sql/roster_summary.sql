SELECT monitor_id, list_sort(list(camera_id)) AS camera_ids, count(*)::BIGINT AS camera_count
FROM roster GROUP BY monitor_id
