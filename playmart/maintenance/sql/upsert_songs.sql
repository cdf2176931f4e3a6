WITH staged AS (
    SELECT DISTINCT ON (song_id) song_id, title, artist_id, year, duration
    FROM staging_songs WHERE song_id IS NOT NULL
    ORDER BY load_date DESC, year DESC, duration DESC, title DESC, artist_id DESC
), stored AS (
    SELECT DISTINCT ON (song_id) * FROM dw_songs ORDER BY year DESC, duration DESC, title DESC, artist_id DESC
), merged AS (
    FROM staged UNION ALL FROM stored ANTI JOIN staged USING (song_id)
)
SELECT merged.*,
    CASE
        WHEN stored.song_id IS NULL THEN 'inserted' WHEN merged IS DISTINCT FROM stored THEN 'updated' ELSE 'unchanged'
    END AS action
FROM merged LEFT JOIN stored ON merged.song_id = stored.song_id
