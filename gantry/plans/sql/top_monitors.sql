SELECT monitor_id, count(*)::BIGINT AS car_count
FROM passes WHERE monitor_id IN (SELECT monitor_id FROM roster)
GROUP BY monitor_id
ORDER BY car_count DESC, monitor_id
LIMIT 5
