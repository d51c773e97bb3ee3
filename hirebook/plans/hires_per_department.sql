-- Non-null employee ids hired in 2021 per department id and name.
SELECT d.department_id AS id, d.department_name AS name, CAST(count(e.employee_id) AS BIGINT) AS hired
FROM departments d
JOIN hired_employees e ON e.department_id = d.department_id
WHERE year(timezone('UTC', e.hire_date)) = 2021
GROUP BY d.department_id, d.department_name
