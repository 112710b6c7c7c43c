-- Each monthly sum, once per period of its fiscal year.
-- uses: bronze_tables, statement_rows, star_models
SELECT * EXCLUDE (fact_name, category, amount, row_count),
       category AS us_department_name, amount AS net_cost_current_month,
       row_count AS department_count
FROM facts WHERE fact_name = 'fct_revenue'
