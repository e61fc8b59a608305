SELECT car FROM passes
WHERE car IS NOT NULL AND area_id IN ('01', '02')
GROUP BY car
HAVING bool_or(area_id = '01') AND bool_or(area_id = '02')
