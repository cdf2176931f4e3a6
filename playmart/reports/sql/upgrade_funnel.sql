WITH step_1 AS (
    SELECT user_id, min(ts) AS started, min(ts) AS reached FROM staging_events
    WHERE page = 'NextSong' AND level = 'free' AND user_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
), step_2 AS (
    SELECT user_id, started, min(ts) AS reached FROM staging_events JOIN step_1 USING (user_id)
    WHERE page = 'Upgrade' AND ts > reached AND ts <= started + 2592000000 GROUP BY ALL
), step_3 AS (
    SELECT user_id, started, min(ts) AS reached FROM staging_events JOIN step_2 USING (user_id)
    WHERE page = 'UpgradeDone' AND ts > reached AND ts <= started + 2592000000 GROUP BY ALL
), step_4 AS (
    SELECT user_id, started, min(ts) AS reached FROM staging_events JOIN step_3 USING (user_id)
    WHERE page = 'NextSong' AND level = 'paid' AND ts > reached AND ts <= started + 2592000000 GROUP BY ALL
)
SELECT date_trunc('week', epoch_ms(step_1.started))::DATE AS week_start, count(*) AS free_listeners,
    count(step_2.reached) AS saw_offer, count(step_3.reached) AS upgraded, count(step_4.reached) AS played_paid
FROM step_1 LEFT JOIN step_2 USING (user_id) LEFT JOIN step_3 USING (user_id) LEFT JOIN step_4 USING (user_id)
GROUP BY ALL
