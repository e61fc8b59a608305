WITH days AS (SELECT date, row_number() OVER (ORDER BY date) AS n FROM (SELECT DISTINCT date FROM passes WHERE date IS NOT NULL)),
cameras AS (SELECT DISTINCT monitor_id, camera_id FROM roster),
seen AS (SELECT DISTINCT monitor_id, camera_id, date FROM passes),
dark AS (
  SELECT c.monitor_id, c.camera_id, d.date, d.n - row_number() OVER (PARTITION BY c.monitor_id, c.camera_id ORDER BY d.n) AS run
  FROM cameras c CROSS JOIN days d
  LEFT JOIN seen s ON s.monitor_id = c.monitor_id AND s.camera_id = c.camera_id AND s.date = d.date
  WHERE s.date IS NULL
)
SELECT monitor_id, camera_id, min(date) AS first_day, max(date) AS last_day, count(*) AS days,
       max(date) = (SELECT max(date) FROM passes) AS ongoing
FROM dark
GROUP BY monitor_id, camera_id, run
