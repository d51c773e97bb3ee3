-- Department names shared by two or more distinct ids.
SELECT department_name, list_sort(list_distinct(list(department_id))) AS ids
FROM departments
WHERE department_name IS NOT NULL AND department_id IS NOT NULL
GROUP BY department_name
HAVING count(DISTINCT department_id) >= 2
