-- Monthly totals when fiscal year 2024 comes from the next extract and all others stay.
-- uses: bronze_tables, statement_rows
SELECT fiscal_year, period_start_date, category AS account, count(*) AS entry_count,
       sum(amount) AS amount_total, max(_ingested_at) AS last_ingested_at
FROM entries WHERE table_name = if(fiscal_year = 2024, 'outlays_next', 'outlays')
GROUP BY ALL
