-- Shared: the entries of both outlay extracts, matched by their full key.
matched AS (
    SELECT coalesce(old.date, new.date) AS date,
           coalesce(old.fiscal_year, new.fiscal_year) AS fiscal_year,
           coalesce(old.category, new.category) AS account,
           coalesce(old.line, new.line) AS line_item,
           old.amount AS old_amount, old._ingested_at AS old_time, old._source AS old_source,
           new.amount AS new_amount, new._ingested_at AS new_time, new._source AS new_source,
           CASE WHEN old.amount IS NULL THEN 'inserted'
                WHEN new.amount IS NULL THEN 'withdrawn'
                WHEN old.amount = new.amount THEN 'unchanged' ELSE 'updated' END AS last_action
    FROM outlay_entries AS old
    FULL JOIN next_outlay_entries AS new
        ON old.date = new.date AND old.fiscal_year = new.fiscal_year
       AND old.category = new.category AND old.line IS NOT DISTINCT FROM new.line
)
