WITH staged AS (
    SELECT DISTINCT user_id, first_name, last_name, gender, level FROM staging_events WHERE page = 'NextSong'
)
SELECT * FROM staged WHERE user_id IS NOT NULL
