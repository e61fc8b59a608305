SELECT * FROM passes WHERE area_id = '01'
