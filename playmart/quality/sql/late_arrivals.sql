WITH judged AS (
    SELECT load_date, load_date > min(load_date) OVER (PARTITION BY event) AS resent,
        load_date - epoch_ms(event.ts)::DATE AS delay
    FROM (SELECT load_date, struct_pack(*COLUMNS(* EXCLUDE (load_date))) AS event FROM staging_events)
)
SELECT load_date, count(*) AS row_count, count(*) FILTER (resent) AS resent_rows, count(late_by) AS late_rows,
    count(DISTINCT late_by) AS days_reopened, median(late_by::DOUBLE) AS median_delay_days
FROM (SELECT *, if(NOT resent AND delay > 0, delay, NULL) AS late_by FROM judged)
GROUP BY ALL
