"""The five reporting views, defined in Spark SQL because a catalog can only store views as SQL.

They return the same rows as the corresponding operators in :mod:`playlog.operators.reports` and
:mod:`playlog.operators.streaks`. ``{fact}`` is the fact table, and ``{today}`` the local date of
the rebuild. ``utc_period`` is an ISO date prefix, regardless of partition granularity.
"""

VIEWS = {
    "rpt_hour_of_week": """
        SELECT listener_id, played_at_day_of_week,
               concat(min(dayofweek(played_date)) - 1, '_', left(played_at_day_of_week, 3))
                   AS day_num,
               played_at_hour, sum(song_duration_ms) / 60000 AS song_duration_mins
        FROM {fact}
        GROUP BY listener_id, played_at_day_of_week, played_at_hour
    """,
    "rpt_listening_streaks": """
        WITH days AS (
            SELECT listener_id, played_date,
                   lag(played_date) OVER (PARTITION BY listener_id ORDER BY played_date)
                       IS DISTINCT FROM played_date - 1 AS starts
            FROM {fact}
            GROUP BY listener_id, played_date
        ), latest AS (
            SELECT listener_id, count_if(starts) AS streak_group,
                   max(played_date) FILTER (WHERE starts) AS streak_start,
                   max(played_date) AS streak_end
            FROM days
            GROUP BY listener_id
        )
        SELECT *, datediff(streak_end, streak_start) + 1L AS streak_length FROM latest
    """,
    # Every song has a matching artist. Using an outer join on a unique key lets Spark eliminate the
    # join for queries that do not select the artist's play count.
    "rpt_most_listened": """
        WITH songs AS (
            SELECT listener_id, song_name, artist_name, min(album_name) AS album_name,
                   min(artist_genre) AS artist_genre, song_link, max(artist_id) AS artist_id,
                   count(*) AS times_song_listened, max(played_date) AS song_last_listened_date
            FROM {fact}
            GROUP BY listener_id, song_name, artist_name, song_link
        ), artists AS (
            SELECT struct(listener_id, artist_id) AS heard, count(*) AS times_artist_listened
            FROM {fact}
            GROUP BY struct(listener_id, artist_id)
        )
        SELECT s.listener_id, song_name, artist_name, album_name, artist_genre, song_link,
               times_song_listened, times_artist_listened, song_last_listened_date
        FROM songs s
        LEFT JOIN artists ON heard = struct(s.listener_id, s.artist_id)
        WHERE s.artist_id IS NOT NULL
    """,
    "rpt_new_discovers": """
        WITH names AS (
            SELECT listener_id, artist_name, artist_id,
                   count(artist_id) AS plays, max(played_at) AS last_played_at
            FROM {fact}
            WHERE played_date BETWEEN trunc({today}, 'month') AND last_day({today})
              AND utc_period >= left(string(trunc({today}, 'month') - 1), length(utc_period))
            GROUP BY listener_id, artist_name, artist_id
        ), known AS (
            SELECT DISTINCT listener_id, artist_id
            FROM {fact}
            WHERE played_date < trunc({today}, 'month')
        ), totals AS (
            SELECT listener_id, artist_name, artist_id,
                   sum(plays) OVER all_names AS times_listened,
                   max(last_played_at) OVER all_names AS last_listened_time
            FROM names
            WINDOW all_names AS (PARTITION BY listener_id, artist_id)
        )
        SELECT listener_id, artist_name, artist_id, times_listened, last_listened_time,
               CASE WHEN to_date(last_listened_time) >= trunc({today}, 'week')
                    THEN last_listened_time
                    ELSE cast(trunc(to_date(last_listened_time), 'week') + 6 AS timestamp_ntz)
               END AS current_week
        FROM totals ANTI JOIN known USING (listener_id, artist_id)
    """,
    "rpt_recently_listened": """
        SELECT listener_id, played_at, song_name, artist_name, album_name, artist_genre,
               song_duration_mins, song_link, played_date, last_updated_datetime
        FROM {fact}
    """,
}

# The column summed to monitor each view.
MEASURES = {
    "rpt_hour_of_week": "song_duration_mins",
    "rpt_listening_streaks": "streak_length",
    "rpt_most_listened": "times_song_listened",
    "rpt_new_discovers": "times_listened",
    "rpt_recently_listened": "song_duration_mins",
}
