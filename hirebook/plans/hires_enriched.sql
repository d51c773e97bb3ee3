-- Every hire joined to each department and job row of equal id.
SELECT e.employee_id, e.name, timezone('UTC', e.hire_date) AS hire_date,
       e.department_id, d.department_name, e.job_id, j.job_title
FROM hired_employees e
JOIN departments d ON e.department_id = d.department_id
JOIN jobs j ON e.job_id = j.job_id
