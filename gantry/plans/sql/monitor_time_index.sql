WITH last_visit AS (
    SELECT monitor_id, car, max(action_time) AS action_time
    FROM passes WHERE car IS NOT NULL GROUP BY ALL
), slotted AS (
    SELECT *, (hour(action_time) * 60 + minute(action_time)) // 5 * 5 AS s FROM last_visit
)
SELECT monitor_id,
       strftime(action_time, '%Y-%m-%d') || ' ' || printf('%02d:%02d', s // 60, s % 60) || '~'
           || strftime(action_time, '%Y-%m-%d') || ' ' || printf('%02d:%02d', (s + 5) // 60, (s + 5) % 60) AS range_time,
       list_sort(list(DISTINCT {'car': car, 'action_time': action_time})) AS cars
FROM slotted GROUP BY ALL
