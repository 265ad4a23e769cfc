-- uses: archive_headers
WITH fields AS (
    SELECT series, line_no, line, len(names) AS width, len(string_split(line, ',')) > len(names) AS too_wide,
           place, names[place] AS name, spelled[place] AS spelled_name, string_split(line, ',')[place] AS text
    FROM archive_lines JOIN archive_headers USING (series), unnest(range(1, len(names) + 1)) AS places(place)
    WHERE verdict = 'sound' AND line_no > header_line_no AND line != ''
)
SELECT *,
       try_cast(text AS DECIMAL(18, 8)) AS price,
       try_cast(text AS DECIMAL(28, 10)) AS amount,
       try_cast(text AS DECIMAL(28, 6)) AS epoch_seconds,
       CASE WHEN text IS NULL OR text IN ('', 'NaN', 'nan', 'NA', 'N/A', 'NULL', 'null', 'None') THEN NULL
            WHEN NOT regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]{1,2})?') THEN 'not_a_number'
            WHEN CASE name WHEN 'Timestamp' THEN (epoch_seconds BETWEEN 0 AND 9000000000) IS NOT TRUE
                           WHEN 'Volume' THEN amount IS NULL
                           ELSE price IS NULL END THEN 'out_of_range' END AS fault
FROM fields
