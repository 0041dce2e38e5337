-- Every label of every header, with its minute of the day if it is a valid time.
SELECT file_id, slot_no, CASE WHEN h <= 23 AND m <= 59 THEN h * 60 + m END AS minute_of_day
FROM (
    SELECT file_id, (place - 1)::INTEGER AS slot_no,
           regexp_extract(trim(replace(label, '`', ''), ' '),
                          '^([0-9]{1,2}):([0-9]{1,2})(?::|$)', ['h', 'm']) AS parts,
           try_cast(parts['h'] AS INTEGER) AS h, try_cast(parts['m'] AS INTEGER) AS m
    FROM (SELECT file_id, unnest(labels) AS label, generate_subscripts(labels, 1) AS place
          FROM (SELECT file_id, string_split(header_text, ',') AS labels FROM load_files))
    WHERE place > 1
)
