WITH bands AS (
SELECT monitor_id,
       count(*) FILTER (WHERE speed >= 0 AND speed < 60)::BIGINT AS low,
       count(*) FILTER (WHERE speed >= 60 AND speed < 90)::BIGINT AS normal,
       count(*) FILTER (WHERE speed >= 90 AND speed < 120)::BIGINT AS medium,
       count(*) FILTER (WHERE speed >= 120)::BIGINT AS high
FROM passes GROUP BY monitor_id
)
SELECT row_number() OVER (ORDER BY high DESC, medium DESC, normal DESC, low DESC, monitor_id)::INTEGER AS rank,
       monitor_id, high, medium, normal, low
FROM bands
ORDER BY rank LIMIT 5
