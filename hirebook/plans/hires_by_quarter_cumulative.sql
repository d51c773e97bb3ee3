-- Hires of each year so far, at the end of every quarter.
WITH pairs AS (
  SELECT CAST(year(e.hire_date AT TIME ZONE 'UTC') AS INTEGER) AS year, d.department_name AS department,
         j.job_title AS job, quarter(e.hire_date AT TIME ZONE 'UTC') AS hired_in
  FROM hired_employees e
  JOIN departments d ON e.department_id = d.department_id
  JOIN jobs j ON e.job_id = j.job_id
  WHERE e.hire_date IS NOT NULL
)
SELECT year, department, job, CAST(q.quarter AS INTEGER) AS quarter,
       count(*) FILTER (WHERE hired_in <= q.quarter) AS hired_to_date
FROM pairs CROSS JOIN (VALUES (1), (2), (3), (4)) AS q(quarter)
GROUP BY year, department, job, q.quarter
