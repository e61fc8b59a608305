WITH params AS (
    SELECT task_id,
           try_strptime(json_extract_string(task_param, '$.startDate[0]'), '%Y-%m-%d')::DATE AS start_date,
           try_strptime(json_extract_string(task_param, '$.endDate[0]'), '%Y-%m-%d')::DATE AS end_date,
           TRY_CAST(json_extract_string(task_param, '$.topNum[0]') AS INTEGER) AS top_num
    FROM tasks WHERE coalesce(json_valid(task_param), false)
), valid AS (
    SELECT * FROM params WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date
)
SELECT v.task_id, p.*
FROM valid v JOIN passes p ON p.date BETWEEN v.start_date AND v.end_date
