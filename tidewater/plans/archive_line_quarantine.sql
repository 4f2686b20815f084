-- archive_line_quarantine: raw lines that are not one complete JSON object
SELECT file, line_no, line
FROM archive_lines
WHERE NOT CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
