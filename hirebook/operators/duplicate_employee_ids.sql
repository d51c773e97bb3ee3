-- Employee ids held by more than one hire row.
WITH distinct_rows AS (
  SELECT employee_id, name, hire_date, department_id, job_id, count(*) AS n
  FROM hired_employees
  WHERE employee_id IS NOT NULL
  GROUP BY ALL
)
SELECT employee_id, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows
FROM distinct_rows
GROUP BY employee_id
HAVING sum(n) > 1
