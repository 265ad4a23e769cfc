-- uses: archive_fields
SELECT series, line_no,
       if(too_wide, 'too_many_fields', arg_min(fault, place)) AS reason,
       if(too_wide, NULL, arg_min(spelled_name, place)) AS column_name,
       line
FROM archive_fields
WHERE too_wide OR fault IS NOT NULL
GROUP BY series, line_no, line, too_wide
