WITH ordered AS (
  SELECT car, action_time, monitor_id, lag(action_time) OVER w AS before, lag(monitor_id) OVER w AS previous
  FROM passes WHERE car IS NOT NULL
  WINDOW w AS (PARTITION BY car ORDER BY action_time, monitor_id)
),
marked AS (SELECT *, before IS NULL OR action_time > before + INTERVAL 30 MINUTE AS starts FROM ordered),
numbered AS (
  SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY car ORDER BY action_time, monitor_id ROWS UNBOUNDED PRECEDING) AS trip
  FROM marked
),
paths AS (
  SELECT car, trip, list(monitor_id ORDER BY action_time, monitor_id) AS path
  FROM numbered WHERE starts OR monitor_id <> previous GROUP BY car, trip
),
lengths AS (SELECT car, path, unnest([3, 4, 5, 6]) AS steps FROM paths),
places AS (SELECT car, path, steps, unnest(range(1, len(path) - steps + 2)) AS place FROM lengths WHERE len(path) >= steps),
runs AS (SELECT car, steps, array_to_string(path[place:place + steps - 1], ',') AS route FROM places)
SELECT route, steps, count(DISTINCT car) AS cars, count(*) AS runs
FROM runs
GROUP BY route, steps
HAVING count(DISTINCT car) >= 10
