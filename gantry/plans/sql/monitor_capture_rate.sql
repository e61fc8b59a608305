WITH ordered AS (
  SELECT car, action_time, monitor_id, lag(action_time) OVER w AS before, lag(monitor_id) OVER w AS previous
  FROM (SELECT DISTINCT car, action_time, monitor_id FROM passes WHERE car IS NOT NULL)
  WINDOW w AS (PARTITION BY car ORDER BY action_time, monitor_id)
),
marked AS (SELECT *, before IS NULL OR action_time > before + INTERVAL 30 MINUTE AS starts FROM ordered),
numbered AS (
  SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY car ORDER BY action_time, monitor_id ROWS UNBOUNDED PRECEDING) AS trip
  FROM marked
),
steps AS (
  SELECT monitor_id AS a, action_time::DATE AS day, lead(monitor_id) OVER w AS b, lead(monitor_id, 2) OVER w AS c
  FROM numbered WHERE starts OR monitor_id <> previous
  WINDOW w AS (PARTITION BY car, trip ORDER BY action_time, monitor_id)
),
drives AS (
  SELECT a, b AS c, NULL AS over_id, day FROM steps WHERE b IS NOT NULL
  UNION ALL SELECT a, c, b, day FROM steps WHERE c <> a
),
between_them AS (
  SELECT a, c, over_id AS monitor_id FROM drives AS d WHERE over_id IS NOT NULL
  GROUP BY a, c, over_id
  HAVING count(*) >= 10 AND 2 * count(*) > (SELECT count(*) FROM drives AS e WHERE e.a = d.a AND e.c = d.c)
)
SELECT monitor_id, day, count(over_id) AS caught, count(*) - count(over_id) AS missed, count(over_id) / count(*) AS capture_rate
FROM drives JOIN between_them USING (a, c)
WHERE over_id IS NULL OR over_id = monitor_id
GROUP BY monitor_id, day
