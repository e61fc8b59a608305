SELECT DISTINCT car FROM passes WHERE monitor_id = '000001' AND car IS NOT NULL
