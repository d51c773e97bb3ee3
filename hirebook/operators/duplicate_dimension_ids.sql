-- Dimension ids held by more than one row, with their distinct labels.
SELECT 'departments' AS table_name, department_id AS id, CAST(count(*) AS BIGINT) AS rows,
       list_sort(list_distinct(list(department_name))) AS labels
FROM departments WHERE department_id IS NOT NULL
GROUP BY department_id HAVING count(*) > 1
UNION ALL
SELECT 'jobs', job_id, CAST(count(*) AS BIGINT), list_sort(list_distinct(list(job_title)))
FROM jobs WHERE job_id IS NOT NULL
GROUP BY job_id HAVING count(*) > 1
