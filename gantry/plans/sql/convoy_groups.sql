WITH RECURSIVE p AS (
    SELECT monitor_id, car, action_time FROM passes WHERE car IS NOT NULL
), edges AS (
    SELECT a.car AS car_a, b.car AS car_b
    FROM p a JOIN p b
      ON a.monitor_id = b.monitor_id AND a.car < b.car
     AND b.action_time <= a.action_time + INTERVAL 300 SECOND
     AND a.action_time <= b.action_time + INTERVAL 300 SECOND
    GROUP BY a.car, b.car
    HAVING count(DISTINCT a.monitor_id) >= 2
), links AS (
    SELECT car_a AS x, car_b AS y FROM edges UNION SELECT car_b, car_a FROM edges
), reach(node, label) AS (
    SELECT DISTINCT x, x FROM links
    UNION
    SELECT l.y, r.label FROM reach r JOIN links l ON l.x = r.node
), groups AS (
    SELECT node AS car, min(label) AS group_id FROM reach GROUP BY node
)
SELECT car, group_id, (count(*) OVER (PARTITION BY group_id))::BIGINT AS group_size FROM groups
