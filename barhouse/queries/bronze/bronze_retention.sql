SELECT * EXCLUDE (loaded_at) FROM bronze_bars WHERE ts IS NULL OR ts >= TIMESTAMP '2024-03-01 12:00:00'
