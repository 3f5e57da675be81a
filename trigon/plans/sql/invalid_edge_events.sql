-- Events that cannot be edges, with the reason.
SELECT event_id, batch_id, src, dst, ingest_time,
  CASE WHEN src IS NULL OR dst IS NULL THEN 'null_endpoint' ELSE 'self_loop' END AS reason
FROM edge_events WHERE src IS NULL OR dst IS NULL OR src = dst
