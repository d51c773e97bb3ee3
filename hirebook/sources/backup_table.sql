-- A snapshot read back holds exactly the table's rows.
SELECT employee_id, name, timezone('UTC', hire_date) AS hire_date, department_id, job_id FROM hired_employees
