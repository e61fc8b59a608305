WITH task AS (
    SELECT try_strptime(json_extract_string(task_param, '$.startDate[0]'), '%Y-%m-%d')::DATE AS s,
           try_strptime(json_extract_string(task_param, '$.endDate[0]'), '%Y-%m-%d')::DATE AS e
    FROM tasks WHERE task_id = 7
), per_monitor AS (
    SELECT a.area_name, p.road_id, p.monitor_id, count(*) AS n
    FROM passes p JOIN task ON p.date BETWEEN task.s AND task.e
    JOIN areas a ON p.area_id = a.area_id
    WHERE p.road_id IS NOT NULL
    GROUP BY ALL
), flow AS (
    SELECT area_name, road_id, sum(n)::BIGINT AS car_count,
           MAP(list(monitor_id ORDER BY monitor_id), list(n ORDER BY monitor_id)) AS monitor_infos
    FROM per_monitor GROUP BY ALL
)
SELECT *, CASE WHEN car_count > 170 THEN 'A LEVEL' WHEN car_count > 160 THEN 'B LEVEL'
               WHEN car_count > 150 THEN 'C LEVEL' ELSE 'D LEVEL' END AS flow_level
FROM flow
QUALIFY row_number() OVER (PARTITION BY area_name ORDER BY car_count DESC, road_id) <= 3
