-- Manifest of the 40,000-line batches.
SELECT batch_id, count(*)::BIGINT AS n_lines FROM (
  SELECT (row_number() OVER (ORDER BY file_name, line_no) - 1) // 40000 AS batch_id FROM edge_lines) GROUP BY 1
