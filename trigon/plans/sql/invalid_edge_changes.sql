-- Changes that cannot be applied.
SELECT seq, src, dst, op, CASE
  WHEN src IS NULL OR dst IS NULL THEN 'null_endpoint'
  WHEN op IS NULL OR trim(op) NOT IN ('+', '-') THEN 'bad_op'
  ELSE 'self_loop' END AS reason
FROM edge_changes WHERE src IS NULL OR dst IS NULL OR op IS NULL OR trim(op) NOT IN ('+', '-') OR src = dst
