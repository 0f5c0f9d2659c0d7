-- needs: landed_rows
SELECT * FROM raw_events UNION ALL SELECT * FROM landed_rows
