SELECT * FROM passes WHERE monitor_id IN ('000000', '000001', '000002', '000003')
