-- Rows and money total of each of the eight models.
-- uses: bronze_tables, statement_rows, star_models, model_rows
SELECT model_name, layer, if(layer = 'marts', 'table', 'view') AS materialized,
       count(is_row) AS row_count, sum(amount) AS amount_total
FROM models LEFT JOIN model_rows USING (model_name, layer)
GROUP BY ALL
