-- Shared: every calendar day of each cash line, with the position that holds on it.
open_days AS (
    SELECT category, line, date AS read_on, amount,
           date + CAST(unnest(range(days_held)) AS INTEGER) AS day
    FROM (
        SELECT *, coalesce(lead(date) OVER (PARTITION BY category, line ORDER BY date) - date, 1)
                      AS days_held
        FROM readings
    )
)
