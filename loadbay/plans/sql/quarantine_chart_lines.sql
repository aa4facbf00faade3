SELECT file_id, line_no, line_text, reason, column_name
FROM {{checked_chart_lines}}
WHERE reason IS NOT NULL
