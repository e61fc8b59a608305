SELECT car,
       list(monitor_id ORDER BY monitor_id) FILTER (WHERE monitor_id IN ('000000', '000001', '000002', '000003')) AS monitors_a,
       list(monitor_id ORDER BY monitor_id) FILTER (WHERE monitor_id IN ('000004', '000005', '000006', '000007')) AS monitors_b
FROM passes
WHERE car IS NOT NULL
GROUP BY car
HAVING bool_or(monitor_id IN ('000000', '000001', '000002', '000003'))
   AND bool_or(monitor_id IN ('000004', '000005', '000006', '000007'))
