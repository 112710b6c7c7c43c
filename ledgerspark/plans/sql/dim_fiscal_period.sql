-- The periods of Silver revenues and outlays.
-- uses: bronze_tables, statement_rows, star_models
SELECT * FROM periods
