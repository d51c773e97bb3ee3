-- One thousand generated hires numbered after the highest employee id.
SELECT CAST((SELECT coalesce(max(employee_id), 0) FROM hired_employees) + i AS BIGINT) AS employee_id,
       'Empleado_' || CAST(i AS VARCHAR) AS name,
       TIMESTAMP '2026-06-01 09:00:00' + i * INTERVAL 1 MINUTE AS hire_date,
       CAST(i % 10 + 1 AS BIGINT) AS department_id,
       CAST(i % 5 + 1 AS BIGINT) AS job_id
FROM range(1, 1001) AS t(i)
