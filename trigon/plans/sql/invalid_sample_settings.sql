-- Settings that cannot run, first reason that applies.
SELECT setting_id, CASE
  WHEN capacity < 3 THEN 'bad_capacity'
  WHEN policy IS NULL OR lower(trim(policy)) NOT IN ('priority', 'bernoulli') THEN 'bad_policy'
  ELSE 'bad_rounding' END AS reason
FROM sample_settings
WHERE capacity < 3 OR policy IS NULL OR lower(trim(policy)) NOT IN ('priority', 'bernoulli')
   OR (rounding IS NOT NULL AND lower(trim(rounding)) NOT IN ('result', 'factor'))
