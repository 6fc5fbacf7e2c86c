SELECT layer, table_name, count(row_key) AS row_count, max(stored_time) AS newest,
    sum(score) AS score_sum
FROM (FROM {{baseline.silver_rows}} UNION ALL FROM {{baseline_silver.gold_rows}})
GROUP BY ALL
