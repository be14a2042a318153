"""Monday digest of each listener's previous week, as a table and as a chat message."""

from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    concat_ws,
    date_add,
    format_string,
    get,
    greatest,
    inline,
    length,
    lit,
    lpad,
    regexp_replace,
    size,
    sort_array,
    struct,
    to_date,
    transform,
    translate,
    trim,
    try_divide,
    weekday,
    when,
)

from playlog.execution import materialize
from playlog.functions.numbers import coalesce_zero
from playlog.functions.text import null_if_empty
from playlog.functions.times import LOCAL_ZONE, as_local, get_week_start, weekday_name
from playlog.operators import named_queries
from playlog.operators.named_queries import DEFAULT_LIMIT

_WEEK = timedelta(days=7)
_CHART_HEADINGS = {"artist": "Top artists", "song": "Top songs", "genre": "Top genres"}


def get_previous_week(as_of: datetime, zone: str = LOCAL_ZONE) -> tuple[date, date]:
    """Return the Monday and Sunday of the last full week before ``as_of``."""
    monday = get_week_start(as_local(as_of, zone).date()) - _WEEK
    return monday, monday + timedelta(days=6)


def weekly_digest(
    plays: DataFrame,
    genres: DataFrame,
    as_of: datetime,
    limit: int = DEFAULT_LIMIT,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Return totals, daily plays and top artists, songs and genres as ranked rows per section.

    Like the underlying named queries, this filters by UTC date and includes excluded plays.
    """
    week = get_previous_week(as_of, zone)
    columns = [
        "listener_id",
        "played_date_utc",
        "song_name",
        "artist_name",
        "artist_id",
        "track_id",
    ]
    plays = materialize(named_queries.plays_between(plays, *week).select(*columns))

    def build_entry(
        section: str, rank: Column, label: Column, value_column: str = "play_count"
    ) -> Column:
        return struct(
            lit(week[0]).alias("week_start"),
            lit(section).alias("section"),
            rank.alias("rank"),
            label.cast("string").alias("label"),
            col(value_column).alias("value"),
        )

    def explode_entries(df: DataFrame, *entries: Column) -> DataFrame:
        return df.select("listener_id", inline(array(*entries)))

    def build_chart_section(
        df: DataFrame, section: str, label_column: str
    ) -> DataFrame:
        return explode_entries(df, build_entry(section, col("rank"), col(label_column)))

    sections = [
        explode_entries(
            named_queries.total_listens(plays, *week),
            build_entry("total", lit(1), lit("total_plays"), "total_plays"),
            build_entry("total", lit(2), lit("days_listened"), "days_listened"),
        ),
        explode_entries(
            named_queries.listening_activity_by_date(plays, *week),
            build_entry("day", weekday("date") + 1, col("date")),
        ),
        build_chart_section(
            named_queries.top_artists(plays, *week, limit), "artist", "artist_name"
        ),
        build_chart_section(
            named_queries.top_songs(plays, *week, limit), "song", "song_name"
        ),
        build_chart_section(
            named_queries.top_genres(plays, genres, *week, limit), "genre", "genre"
        ),
    ]
    return reduce(DataFrame.unionByName, sections)


def build_digest_messages(
    digest: DataFrame, plays: DataFrame, week_start: date
) -> DataFrame:
    """Format the digest for the week of ``week_start`` as one chat message per listener.

    Each message has headings, aligned tables in code blocks, and week-over-week trends, for which
    the prior week is read from ``plays``. The digest's limit bounds the rows collected per listener.
    """
    previous_week_plays = named_queries.plays_between(
        plays, week_start - _WEEK, week_start - timedelta(days=1)
    )
    entry = struct("rank", "label", "value")
    sections = digest.groupBy("listener_id", "week_start").agg(
        *[
            sort_array(collect_list(when(col("section") == name, entry))).alias(name)
            for name in ("total", "day", *_CHART_HEADINGS)
        ]
    )
    metrics = sections.join(
        previous_week_plays.groupBy("listener_id").count(), "listener_id", "left"
    )
    metrics = metrics.withColumns(
        {
            "total_plays": get("total", 0)["value"],
            "days_listened": get("total", 1)["value"],
            "previous_plays": coalesce_zero("count"),
        }
    )
    message = concat_ws(
        "\n\n",
        _format_intro(),
        _format_daily_table(),
        *[
            _format_chart_table(section, heading)
            for section, heading in _CHART_HEADINGS.items()
        ],
        _format_trends(),
    )
    return metrics.select(
        "listener_id",
        "week_start",
        "total_plays",
        "previous_plays",
        message.alias("message"),
    )


def _format_count(count: Column, noun: str) -> Column:
    return format_string(f"%,d {noun}%s", count, when(count == 1, "").otherwise("s"))


def _sanitize_label(label: Column) -> Column:
    """Collapse a label to one line and replace backticks so it cannot close its code block."""
    single_line = trim(regexp_replace(translate(label, "`", "'"), r"(?:\R|\s)++", " "))
    return coalesce(null_if_empty(single_line), lit("(unknown)"))


def _table(heading: str, header: Column, rows: Column) -> Column:
    text = concat_ws("\n", lit(f"*{heading}*\n```"), header, rows, lit("```"))
    return when(size(rows) > 0, text)


def _format_plays_cell(value: Column) -> Column:
    width = greatest(length(col("total_plays").cast("string")), lit(len("Plays")))
    return lpad(value.cast("string"), width, " ")


def _format_intro() -> Column:
    return format_string(
        "*Your week in music: %s to %s*\nYou logged %s on %s.",
        col("week_start").cast("string"),
        date_add("week_start", 6).cast("string"),
        _format_count(col("total_plays"), "play"),
        _format_count(col("days_listened"), "day"),
    )


def _format_daily_table() -> Column:
    row_format = "%-9s  %-10s  %s"

    def format_row(day: Column) -> Column:
        day_name = weekday_name(to_date(day["label"]))
        return format_string(
            row_format, day_name, day["label"], _format_plays_cell(day["value"])
        )

    header = format_string(
        row_format, lit("Day"), lit("Date"), _format_plays_cell(lit("Plays"))
    )
    return _table("Plays per day", header, transform("day", format_row))


def _format_chart_table(section: str, heading: str) -> Column:
    """Format a chart as a table, with names last so their length or script cannot misalign it."""
    row_format = "%3s  %s  %s"

    def format_row(entry: Column) -> Column:
        plays = _format_plays_cell(entry["value"])
        return format_string(
            row_format, entry["rank"], plays, _sanitize_label(entry["label"])
        )

    title = lit(section.capitalize())
    header = format_string(
        row_format, lit("#"), _format_plays_cell(lit("Plays")), title
    )
    return _table(heading, header, transform(section, format_row))


def _format_trends() -> Column:
    plays = col("total_plays")
    previous_plays = col("previous_plays")
    change_text = format_string(
        "- Plays were %s %.0f%% on the week before (%,d to %,d).",
        when(plays > previous_plays, "up").otherwise("down"),
        try_divide(F.abs(plays - previous_plays) * 100.0, previous_plays),
        previous_plays,
        plays,
    )
    volume_text = (
        when(previous_plays == 0, "- You played nothing the week before.")
        .when(
            plays == previous_plays, "- You played exactly as much as the week before."
        )
        .otherwise(change_text)
    )
    max_daily_plays = array_max(col("day.value"))
    busiest_day = get(F.filter("day", lambda day: day["value"] == max_daily_plays), 0)
    busiest_day_text = format_string(
        "- %s was your busiest day, with %s.",
        trim(weekday_name(to_date(busiest_day["label"]))),
        _format_count(max_daily_plays, "play"),
    )

    def format_top_entry(section: str) -> Column:
        top_entry = get(section, 0)
        sentence = format_string(
            f"- Your top {section}, %s, made up %.0f%% of your plays.",
            _sanitize_label(top_entry["label"]),
            top_entry["value"] * 100.0 / plays,
        )
        return when(top_entry["value"] > 1, sentence)

    top_entry_texts = [format_top_entry(section) for section in _CHART_HEADINGS]
    return concat_ws(
        "\n", lit("*Notable trends*"), volume_text, busiest_day_text, *top_entry_texts
    )
