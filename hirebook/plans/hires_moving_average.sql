-- Quarterly hires per department with a trailing mean over four quarters.
WITH pairs AS (
  SELECT d.department_id, d.department_name, e.employee_id,
         year(timezone('UTC', e.hire_date)) * 4 + quarter(timezone('UTC', e.hire_date)) - 1 AS qi
  FROM departments d
  JOIN hired_employees e ON e.department_id = d.department_id
  WHERE e.hire_date IS NOT NULL
),
counts AS (
  SELECT department_id, department_name, qi, count(employee_id) AS hired
  FROM pairs GROUP BY department_id, department_name, qi
),
spans AS (
  SELECT department_id, department_name, min(qi) AS lo, max(qi) AS hi
  FROM counts GROUP BY department_id, department_name
),
grid AS (
  SELECT department_id, department_name, unnest(generate_series(lo, hi)) AS qi FROM spans
),
filled AS (
  SELECT g.department_id, g.department_name, g.qi, coalesce(c.hired, 0) AS hired
  FROM grid g
  LEFT JOIN counts c
    ON g.department_id IS NOT DISTINCT FROM c.department_id
   AND g.department_name IS NOT DISTINCT FROM c.department_name
   AND g.qi = c.qi
)
SELECT department_id, department_name,
       CAST(qi // 4 AS INTEGER) AS year, CAST(qi % 4 + 1 AS INTEGER) AS quarter,
       CAST(hired AS BIGINT) AS hired,
       CAST(avg(hired) OVER (PARTITION BY department_id, department_name ORDER BY qi
                             ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS DOUBLE) AS moving_avg
FROM filled
