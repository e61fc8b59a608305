WITH per_monitor AS (
    SELECT a.area_name, p.road_id, p.monitor_id, count(*) AS n
    FROM passes p JOIN areas a ON p.area_id = a.area_id
    WHERE p.road_id IS NOT NULL
    GROUP BY ALL
)
SELECT area_name, road_id, sum(n)::BIGINT AS car_count,
       MAP(list(monitor_id ORDER BY monitor_id), list(n ORDER BY monitor_id)) AS monitor_infos
FROM per_monitor GROUP BY ALL
