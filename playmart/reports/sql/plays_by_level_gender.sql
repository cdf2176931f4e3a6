SELECT level, gender, count(*) AS plays, count(DISTINCT user_id) AS listeners,
    count(DISTINCT (user_id, session_id)) AS sessions, count(*) / (SELECT count(*) FROM dw_songplays) AS play_share
FROM dw_songplays LEFT JOIN (SELECT user_id, min(gender) AS gender FROM dw_users GROUP BY ALL) USING (user_id)
GROUP BY level, gender
