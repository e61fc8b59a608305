SELECT * FROM passes WHERE car IN ('赣J00146', '鲁M00081', '辽Q00016')
