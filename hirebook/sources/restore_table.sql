-- After backup, append and restore, the table holds the rows at backup time.
SELECT employee_id, name, timezone('UTC', hire_date) AS hire_date, department_id, job_id FROM hired_employees
