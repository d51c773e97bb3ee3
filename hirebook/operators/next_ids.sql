-- The next free id of each table.
SELECT 'departments' AS table_name, CAST(coalesce(max(department_id), 0) + 1 AS BIGINT) AS next_id FROM departments
UNION ALL
SELECT 'jobs', CAST(coalesce(max(job_id), 0) + 1 AS BIGINT) FROM jobs
UNION ALL
SELECT 'hired_employees', CAST(coalesce(max(employee_id), 0) + 1 AS BIGINT) FROM hired_employees
