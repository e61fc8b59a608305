WITH bands AS (
SELECT monitor_id,
       count(*) FILTER (WHERE speed >= 0 AND speed < 60)::BIGINT AS low,
       count(*) FILTER (WHERE speed >= 60 AND speed < 90)::BIGINT AS normal,
       count(*) FILTER (WHERE speed >= 90 AND speed < 120)::BIGINT AS medium,
       count(*) FILTER (WHERE speed >= 120)::BIGINT AS high
FROM passes GROUP BY monitor_id
), top AS (
    SELECT monitor_id FROM bands ORDER BY high DESC, medium DESC, normal DESC, low DESC, monitor_id LIMIT 5
)
SELECT monitor_id,
       row_number() OVER (PARTITION BY monitor_id ORDER BY speed DESC, action_time NULLS LAST, car NULLS LAST,
                          camera_id NULLS LAST, road_id NULLS LAST, date NULLS LAST)::INTEGER AS rank,
       date, camera_id, car, action_time, speed, road_id
FROM passes
WHERE speed IS NOT NULL AND monitor_id IN (SELECT monitor_id FROM top)
QUALIFY rank <= 10
