SELECT objectID, department FROM objects o
WHERE department IS NOT NULL AND department <> ''
  AND NOT EXISTS (SELECT 1 FROM departments d WHERE d.displayName = o.department)
