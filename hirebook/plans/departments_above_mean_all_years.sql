-- The above-mean report for every year, each year against its own mean.
WITH c AS (
  SELECT CAST(year(timezone('UTC', e.hire_date)) AS INTEGER) AS year,
         d.department_id AS id, d.department_name AS name, count(e.employee_id) AS hired
  FROM departments d
  JOIN hired_employees e ON e.department_id = d.department_id
  WHERE e.hire_date IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT year, id, name, CAST(hired AS BIGINT) AS hired
FROM c
QUALIFY hired > avg(hired) OVER (PARTITION BY year)
