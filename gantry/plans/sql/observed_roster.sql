SELECT DISTINCT monitor_id, camera_id FROM passes WHERE camera_id IS NOT NULL
