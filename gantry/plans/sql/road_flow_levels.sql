WITH flow AS (
    SELECT a.area_name, p.road_id, count(*)::BIGINT AS car_count
    FROM passes p JOIN areas a ON p.area_id = a.area_id
    WHERE p.road_id IS NOT NULL
    GROUP BY ALL
)
SELECT area_name, road_id, car_count,
       CASE WHEN car_count > 170 THEN 'A LEVEL' WHEN car_count > 160 THEN 'B LEVEL'
            WHEN car_count > 150 THEN 'C LEVEL' ELSE 'D LEVEL' END AS flow_level
FROM flow
