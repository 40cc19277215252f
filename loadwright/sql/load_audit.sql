SELECT contract_name, step, level, count(*) AS runs, CAST(sum(row_count) AS BIGINT) AS rows,
       min(execution_date) AS first_run, max(execution_date) AS last_run
FROM load_log
GROUP BY contract_name, step, level
