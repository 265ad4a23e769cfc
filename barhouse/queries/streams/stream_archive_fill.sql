-- uses: archive_forward_fill
SELECT * EXCLUDE (filled_fields) FROM archive_forward_fill
