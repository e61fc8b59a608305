WITH ahead AS (
    SELECT monitor_id AS m0,
           lead(monitor_id, 1) OVER w AS m1, lead(monitor_id, 2) OVER w AS m2,
           lead(monitor_id, 3) OVER w AS m3, lead(monitor_id, 4) OVER w AS m4
    FROM passes WHERE car IS NOT NULL
    WINDOW w AS (PARTITION BY car ORDER BY action_time, monitor_id, camera_id NULLS LAST)
), c AS (
    SELECT count(*) FILTER (WHERE m0 = '000002') AS c1,
           count(*) FILTER (WHERE m0 = '000002' AND m1 = '000015') AS c2,
           count(*) FILTER (WHERE m0 = '000002' AND m1 = '000015' AND m2 = '000017') AS c3,
           count(*) FILTER (WHERE m0 = '000002' AND m1 = '000015' AND m2 = '000017' AND m3 = '000019') AS c4,
           count(*) FILTER (WHERE m0 = '000002' AND m1 = '000015' AND m2 = '000017' AND m3 = '000019' AND m4 = '000007') AS c5
    FROM ahead
), counts AS (
    SELECT 1 AS step, '000002' AS prefix, c1 AS count FROM c
    UNION ALL SELECT 2, '000002,000015', c2 FROM c
    UNION ALL SELECT 3, '000002,000015,000017', c3 FROM c
    UNION ALL SELECT 4, '000002,000015,000017,000019', c4 FROM c
    UNION ALL SELECT 5, '000002,000015,000017,000019,000007', c5 FROM c
)
SELECT step::INTEGER AS step, prefix,
       ((200::HUGEINT * CAST((count::DOUBLE / prev::DOUBLE) * 1152921504606846976.0 AS HUGEINT) + 1152921504606846976) // 2305843009213693952)::DOUBLE / 100.0 AS rate
FROM (SELECT *, lag(count) OVER (ORDER BY step) AS prev FROM counts)
WHERE prev > 0
