-- uses: archive_load
SELECT * FROM archive_load
