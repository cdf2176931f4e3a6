WITH staged AS (
    SELECT DISTINCT ON (user_id) user_id, first_name, last_name, gender, level
    FROM staging_events WHERE page = 'NextSong' AND user_id IS NOT NULL
    ORDER BY ts DESC, level DESC, last_name DESC, first_name DESC, gender DESC
), stored AS (
    SELECT DISTINCT ON (user_id) * FROM dw_users ORDER BY level DESC, last_name DESC, first_name DESC, gender DESC
), merged AS (
    FROM staged UNION ALL FROM stored ANTI JOIN staged USING (user_id)
)
SELECT merged.*,
    CASE
        WHEN stored.user_id IS NULL THEN 'inserted' WHEN merged IS DISTINCT FROM stored THEN 'updated' ELSE 'unchanged'
    END AS action
FROM merged LEFT JOIN stored ON merged.user_id = stored.user_id
