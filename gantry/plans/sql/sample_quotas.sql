WITH hourly AS (
    SELECT CAST(action_time AS DATE) AS day, hour(action_time)::INTEGER AS hour, count(DISTINCT car)::BIGINT AS cars
    FROM passes WHERE car IS NOT NULL GROUP BY ALL
), d AS (
    SELECT day, sum(cars) AS d FROM hourly GROUP BY day
), per AS (
    SELECT 3000 // count(DISTINCT day) AS per_day FROM hourly
)
SELECT h.day, h.hour, h.cars,
       least(h.cars, trunc((h.cars::DOUBLE / d.d::DOUBLE) * per.per_day::DOUBLE))::BIGINT AS quota
FROM hourly h JOIN d ON h.day = d.day, per
