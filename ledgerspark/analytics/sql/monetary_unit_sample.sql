-- The outlay entries that 500 evenly spaced points hit. Positions are compared times 1,000, which
-- keeps them exact.
-- uses: bronze_tables, statement_rows
WITH running AS (
    SELECT *, sum(abs(amount)) OVER (ORDER BY arrival_seq) AS running_total FROM outlay_entries
),
points AS (
    SELECT CAST(2 * k - 1 AS INTEGER) * (SELECT max(running_total) FROM running) AS point
    FROM range(1, 501) AS t (k)
)
SELECT arrival_seq, date, fiscal_year, category AS account, line AS line_item,
       amount AS consol_cost, running_total, CAST(count(*) AS INTEGER) AS hits
FROM running
JOIN points ON point <= 1000 * running_total AND point > 1000 * (running_total - abs(amount))
GROUP BY ALL
