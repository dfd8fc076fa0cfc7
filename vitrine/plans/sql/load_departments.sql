SELECT departmentId, displayName AS departmentName
FROM departments WHERE departmentId IS NOT NULL OR displayName IS NOT NULL
