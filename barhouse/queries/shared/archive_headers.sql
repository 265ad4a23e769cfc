SELECT series, min(line_no) AS header_line_no, count(*) - 1 AS data_lines,
       string_split(arg_min(line, line_no), ',') AS spelled,
       list_transform(spelled, lambda name: if(name = 'Volume_(BTC)', 'Volume', name)) AS names,
       ['Timestamp', 'Open', 'High', 'Low', 'Close', 'Volume', 'Weighted_Price'] AS known,
       CASE WHEN NOT list_has_all(known, names) THEN 'unknown_column'
            WHEN list_unique(names) < len(names) THEN 'repeated_column'
            WHEN NOT list_contains(names, 'Timestamp') THEN 'no_timestamp'
            ELSE 'sound' END AS verdict
FROM archive_lines
GROUP BY series
