SELECT car, count(DISTINCT (monitor_id, action_time)) AS offences, count(DISTINCT action_time::DATE) AS days,
       count(DISTINCT monitor_id) AS monitors, max(speed) AS max_speed, max(action_time) AS last_offence
FROM passes
WHERE car IS NOT NULL AND speed >= 120
GROUP BY car
HAVING count(DISTINCT action_time::DATE) >= 2
