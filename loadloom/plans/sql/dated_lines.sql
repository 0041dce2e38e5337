-- Every meter line with its fields, and its date if that is a real one.
SELECT customer_id, file_id, line_no, string_split(line_text, ',') AS fields,
       CASE WHEN regexp_full_match(trim(fields[1], ' '), '[0-9]{8}')
             AND trim(fields[1], ' ') >= '00010101'
            THEN try_strptime(trim(fields[1], ' '), '%Y%m%d') END AS day_start
FROM load_days
