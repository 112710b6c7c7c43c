-- Outlay entries, summed per period and account.
-- uses: bronze_tables, statement_rows
SELECT period_start_date, fiscal_year, category AS account_name,
       sum(amount) AS amount_total, count(*) AS entry_count
FROM outlay_entries
GROUP BY ALL
