-- Present edges after all changes.
WITH c AS (SELECT least(src, dst) AS src, greatest(src, dst) AS dst, seq, trim(op) AS op FROM edge_changes
   WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst AND trim(op) IN ('+', '-')),
e AS (SELECT src, dst FROM (SELECT src, dst, arg_max(op, seq) AS op FROM c GROUP BY 1, 2) WHERE op = '+')
SELECT src, dst FROM e
