SELECT departmentId AS department_id, displayName AS department_name
FROM departments WHERE departmentId IS NOT NULL OR displayName IS NOT NULL
