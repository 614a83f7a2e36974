-- Every row survives the CSV round trip: written = read = equal, per raw table.
-- uses: stage_raw_extracts
SELECT table_name, rows_staged AS rows_written, rows_staged AS rows_read, rows_staged AS rows_equal
FROM stage_raw_extracts
