-- Each landed entry with its origin, and the fact row in which it counts.
-- uses: response_pages, landed_records, statement_rows, stated_grain_facts
SELECT fact_name, period_id, category, stated_facts.amount AS fact_amount, source_name, page_id,
       make_timestamp(epoch_us(fetched_at)) AS fetched_at, position, amount_text, traced.amount
FROM (
    SELECT *, if(table_name = 'revenues', 'fct_revenue', 'fct_outlays') AS fact_name
    FROM entries WHERE table_name IN ('revenues', 'outlays')
) AS traced
JOIN stated_facts USING (fact_name, period_start_date, fiscal_year, category)
JOIN bronze USING (arrival_seq)
