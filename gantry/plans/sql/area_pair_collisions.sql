WITH car_area AS (
    SELECT DISTINCT car, area_id FROM passes WHERE car IS NOT NULL AND area_id IS NOT NULL
)
SELECT a.area_id AS area_a, b.area_id AS area_b, count(*)::BIGINT AS cars
FROM car_area a JOIN car_area b ON a.car = b.car AND a.area_id < b.area_id
GROUP BY ALL
