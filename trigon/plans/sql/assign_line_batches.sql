-- Every line numbered in order and cut into batches of 40,000.
SELECT file_name, line_no, (row_number() OVER (ORDER BY file_name, line_no) - 1)::BIGINT AS seq,
       ((row_number() OVER (ORDER BY file_name, line_no) - 1) // 40000)::BIGINT AS batch_id FROM edge_lines
