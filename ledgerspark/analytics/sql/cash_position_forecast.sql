-- Exponential smoothing of each cash line, with the best of ten weights.
-- uses: bronze_tables, statement_rows
WITH series AS (
    SELECT category AS account, line AS line_item, count(*) AS reading_count,
           max(date) AS last_date,
           list({'level': CAST(amount AS DOUBLE), 'squares': CAST(0 AS DOUBLE)} ORDER BY date)
               AS steps
    FROM readings GROUP BY ALL HAVING count(*) >= 10
),
fits AS (
    SELECT *, list_reduce(steps, lambda old, new: {
                  'level': old.level + weight * (new.level - old.level),
                  'squares': old.squares + pow(new.level - old.level, 2)}) AS fit
    FROM (SELECT *, CAST(unnest(range(1, 11)) AS DOUBLE) / 10 AS weight FROM series)
)
SELECT account, line_item, reading_count, last_date, weight, fit.level AS forecast,
       sqrt(fit.squares / (reading_count - 1)) AS rmse
FROM fits
QUALIFY row_number() OVER (PARTITION BY account, line_item ORDER BY fit.squares, weight) = 1
