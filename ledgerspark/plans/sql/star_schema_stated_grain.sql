-- Both facts at the stated grain.
-- uses: bronze_tables, statement_rows, stated_grain_facts
SELECT fact_name, period_id, period_start_date, fiscal_year, fiscal_year_label,
       fiscal_quarter_label, calendar_month_label, category, amount, row_count AS entry_count
FROM stated_facts
