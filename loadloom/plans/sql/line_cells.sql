-- uses: dated_lines
-- Every field of every meter line; slot 0 is the date.
SELECT file_id, line_no, unnest(fields) AS cell, generate_subscripts(fields, 1) - 1 AS slot_no
FROM dated_lines
