-- Hires of 2021 per department name and job title, split by UTC quarter.
SELECT d.department_name AS department, j.job_title AS job,
       CAST(count(*) FILTER (WHERE quarter(timezone('UTC', e.hire_date)) = 1) AS BIGINT) AS Q1,
       CAST(count(*) FILTER (WHERE quarter(timezone('UTC', e.hire_date)) = 2) AS BIGINT) AS Q2,
       CAST(count(*) FILTER (WHERE quarter(timezone('UTC', e.hire_date)) = 3) AS BIGINT) AS Q3,
       CAST(count(*) FILTER (WHERE quarter(timezone('UTC', e.hire_date)) = 4) AS BIGINT) AS Q4
FROM hired_employees e
JOIN departments d ON e.department_id = d.department_id
JOIN jobs j ON e.job_id = j.job_id
WHERE year(timezone('UTC', e.hire_date)) = 2021
GROUP BY d.department_name, j.job_title
ORDER BY department ASC NULLS FIRST, job ASC NULLS FIRST
