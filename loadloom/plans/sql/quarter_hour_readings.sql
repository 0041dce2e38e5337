-- uses: dated_lines, header_slots, line_cells, cell_numbers
SELECT customer_id, file_id, line_no, slot_no,
       day_start + to_minutes(minute_of_day) AS reading_ts,
       number AS load_kwh, number IS NULL AS load_missing_original
FROM dated_lines
JOIN header_slots USING (file_id)
LEFT JOIN line_cells USING (file_id, line_no, slot_no)
LEFT JOIN cell_numbers USING (cell)
