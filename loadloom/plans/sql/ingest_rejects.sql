-- uses: dated_lines, header_slots, line_cells, cell_numbers
WITH checked AS (
    SELECT customer_id, file_id, line_no,
           len(fields) - len(string_split(header_text, ',')) AS excess,
           CASE WHEN customer_id NOT IN (SELECT customer_id FROM participants) THEN 'no_metadata'
                WHEN header_text IS NULL THEN 'no_header'
                WHEN day_start IS NULL THEN 'bad_date' END AS lost
    FROM dated_lines LEFT JOIN load_files USING (file_id)
), damage AS (
    SELECT customer_id, file_id, line_no,
           count(slot_no) - count(minute_of_day) AS bad_label,
           count(*) FILTER (trim(cell, ' ') <> '' AND number IS NULL) AS bad_value,
           -min(excess) AS short_line, min(excess) AS surplus_fields
    FROM checked
    LEFT JOIN header_slots USING (file_id)
    LEFT JOIN line_cells USING (file_id, line_no, slot_no)
    LEFT JOIN cell_numbers USING (cell)
    WHERE lost IS NULL GROUP BY ALL
)
SELECT customer_id, file_id, line_no, lost AS reason, NULL::INTEGER AS cells
FROM checked WHERE lost IS NOT NULL
UNION ALL
SELECT customer_id, file_id, line_no, reason, cells::INTEGER
FROM damage UNPIVOT (cells FOR reason IN (bad_label, bad_value, short_line, surplus_fields))
WHERE cells > 0
