SELECT file_name, count(*) AS total_lines, count(*) FILTER (kind = 'blank') AS blank_lines,
       count(*) FILTER (kind = 'header') AS header_lines,
       count(*) FILTER (kind = 'accepted') AS accepted_lines,
       count(*) FILTER (kind = 'rejected') AS rejected_lines,
       arg_min(kind, line_no) = 'header' AS starts_with_header,
       min(line_no) FILTER (kind = 'rejected') AS first_rejected_line
FROM {{classified_csv_lines}}
GROUP BY file_name
