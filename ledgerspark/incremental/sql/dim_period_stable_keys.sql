-- The periods of two loads, numbered in the order in which they became known.
-- uses: bronze_tables, statement_rows
SELECT row_number() OVER (ORDER BY first_load, period_start_date, fiscal_year) AS period_id, *
FROM (
    SELECT period_start_date, fiscal_year,
           min(if(table_name = 'outlays_next', 2, 1)) AS first_load,
           bool_or(table_name != 'outlays') AS active
    FROM entries WHERE table_name IN ('revenues', 'outlays', 'outlays_next')
    GROUP BY ALL
)
