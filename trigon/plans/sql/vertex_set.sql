-- Endpoints of rows with both endpoints set, self-loops included.
SELECT DISTINCT v AS vertex FROM (
  SELECT src AS v FROM edge_events WHERE src IS NOT NULL AND dst IS NOT NULL
  UNION ALL SELECT dst FROM edge_events WHERE src IS NOT NULL AND dst IS NOT NULL)
