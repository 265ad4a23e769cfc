-- uses: typed_lines
SELECT * EXCLUDE (width) FROM typed_lines
