WITH ordered AS (
  SELECT *, lag(action_time) OVER (PARTITION BY car ORDER BY action_time) AS before FROM passes WHERE car IS NOT NULL
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE before IS NULL OR action_time > before + INTERVAL 30 MINUTE)
    OVER (PARTITION BY car ORDER BY action_time) AS trip
  FROM ordered
),
trips AS (
  SELECT car, min(action_time) AS started, max(action_time) AS ended,
         first(area_id ORDER BY action_time, monitor_id, area_id NULLS LAST) AS origin,
         last(area_id ORDER BY action_time, monitor_id, area_id NULLS LAST) AS destination
  FROM numbered GROUP BY car, trip HAVING count(DISTINCT monitor_id) >= 2
)
SELECT o.area_name AS origin_area, d.area_name AS destination_area, hour(started)::INT AS start_hour,
       count(*) AS trips, count(DISTINCT car) AS cars, avg(epoch_us(ended) - epoch_us(started)) / 60000000 AS mean_minutes
FROM trips JOIN areas o ON o.area_id = origin JOIN areas d ON d.area_id = destination
GROUP BY ALL
