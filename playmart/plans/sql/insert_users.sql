WITH staged AS (
    SELECT DISTINCT user_id, first_name, last_name, gender, level FROM staging_events WHERE page = 'NextSong'
), offered AS (
    FROM staged WHERE user_id NOT IN (SELECT user_id FROM dw_users)
)
SELECT * FROM offered WHERE NOT EXISTS (FROM offered WHERE user_id IS NULL)
