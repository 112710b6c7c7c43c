-- Net cost, outlays and closing cash per fiscal period.
-- uses: bronze_tables, statement_rows
SELECT fiscal_year, period_start_date,
       sum(amount) FILTER (table_name = 'revenues') AS net_cost,
       sum(amount) FILTER (table_name = 'outlays') AS outlays,
       sum(amount) FILTER (table_name = 'cash_balance' AND date = last_date) AS closing_cash,
       count(DISTINCT category) FILTER (table_name = 'revenues') AS agency_count
FROM (
    SELECT *, max(date) OVER (
        PARTITION BY table_name, fiscal_year, period_start_date, category, line) AS last_date
    FROM entries JOIN statements USING (table_name)
)
GROUP BY ALL
