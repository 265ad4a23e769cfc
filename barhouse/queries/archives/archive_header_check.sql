-- uses: archive_headers
SELECT series, verdict, list_contains(spelled, 'Volume_(BTC)') AS uses_old_name,
       coalesce(array_to_string(list_filter(names, lambda name: NOT list_contains(known, name)), ','), '') AS unknown_columns,
       coalesce(array_to_string(list_filter(known, lambda name: NOT list_contains(names, name)), ','), '') AS absent_columns,
       data_lines
FROM archive_headers
