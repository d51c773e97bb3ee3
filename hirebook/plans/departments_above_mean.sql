-- Departments that hired strictly more than the 2021 mean, most hires first.
WITH c AS (
  SELECT d.department_id AS id, d.department_name AS name, count(e.employee_id) AS hired
  FROM departments d
  JOIN hired_employees e ON e.department_id = d.department_id
  WHERE year(timezone('UTC', e.hire_date)) = 2021
  GROUP BY d.department_id, d.department_name
)
SELECT id, name, CAST(hired AS BIGINT) AS hired
FROM c
WHERE hired > (SELECT avg(hired) FROM c)
ORDER BY hired DESC, id ASC, name ASC NULLS FIRST
