-- Hires whose department or job id is null or unknown.
WITH flagged AS (
  SELECT e.employee_id, e.name, timezone('UTC', e.hire_date) AS hire_date, e.department_id, e.job_id,
         e.department_id IS NULL OR NOT EXISTS (
           SELECT 1 FROM departments d WHERE d.department_id = e.department_id) AS missing_department,
         e.job_id IS NULL OR NOT EXISTS (
           SELECT 1 FROM jobs j WHERE j.job_id = e.job_id) AS missing_job
  FROM hired_employees e
)
SELECT * FROM flagged WHERE missing_department OR missing_job
