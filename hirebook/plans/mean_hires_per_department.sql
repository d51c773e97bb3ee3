-- Number of departments that hired in 2021 and their mean hires.
WITH c AS (
  SELECT d.department_id, d.department_name, count(e.employee_id) AS hired
  FROM departments d
  JOIN hired_employees e ON e.department_id = d.department_id
  WHERE year(timezone('UTC', e.hire_date)) = 2021
  GROUP BY d.department_id, d.department_name
)
SELECT CAST(count(*) AS BIGINT) AS departments, CAST(avg(hired) AS DOUBLE) AS mean_hired FROM c
