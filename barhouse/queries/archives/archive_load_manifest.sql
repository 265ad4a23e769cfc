-- uses: archive_headers, typed_lines, cleaned_lines
SELECT series, data_lines, count(line_no) AS archive_rows, count(from_end) AS cleaned_rows,
       count(*) FILTER (from_end <= 100000) AS batch_rows,
       min(cleaned_lines.ts) FILTER (from_end <= 100000) AS range_start,
       max(cleaned_lines.ts) FILTER (from_end <= 100000) AS range_end
FROM archive_headers LEFT JOIN typed_lines USING (series) LEFT JOIN cleaned_lines USING (series, line_no)
GROUP BY series, data_lines
