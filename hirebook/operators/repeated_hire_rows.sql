-- Hire rows stored more than once.
SELECT employee_id, name, timezone('UTC', hire_date) AS hire_date, department_id, job_id,
       CAST(count(*) AS BIGINT) AS copies
FROM hired_employees
GROUP BY ALL
HAVING count(*) > 1
