WITH daily AS (
    SELECT epoch_ms(ts)::DATE AS event_date, user_agent, count(*) AS requests,
        count(*) FILTER (status LIKE '4%' OR status LIKE '5%') AS errors
    FROM staging_events WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT *, errors / requests AS error_rate, (
    SELECT sum(errors) / sum(requests) FROM daily p
    WHERE p.user_agent IS NOT DISTINCT FROM d.user_agent AND p.event_date BETWEEN d.event_date - 7 AND d.event_date - 1
) AS prior_rate
FROM daily d
