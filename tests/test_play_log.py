"""Test play log operations against a dictionary-based reference model."""

from datetime import timedelta

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from playlog.operators import play_log
from playlog.schemas import PLAY_BATCH
from tests.support import arrow_table, assert_same_rows, at, play, collect_sorted_rows

START = at("2024-11-03 06:30")
KEYS = st.tuples(st.integers(1, 2), st.integers(0, 5))
VALUES = st.fixed_dictionaries(
    {
        "played_date_utc": st.sampled_from([None, START.date()]),
        "song_name": st.sampled_from([None, "", "Old", "New"]),
        "song_duration_ms": st.sampled_from([None, 0, 1000]),
        "source": st.sampled_from(["native", "import"]),
    }
)
LOGS = st.dictionaries(KEYS, VALUES, min_size=7)


def log_to_plays(log):
    return [
        play(START + timedelta(hours=n), listener, **values)
        for (listener, n), values in log.items()
    ]


@given(LOGS, LOGS)
def test_upsert_preserves_date_and_source_and_is_idempotent(frame, existing, incoming):
    expected = dict(existing)
    for key, values in incoming.items():
        original = existing.get(key, values | {"source": "native"})
        expected[key] = values | {
            column: original[column] for column in ("played_date_utc", "source")
        }

    log_df = frame("plays", *log_to_plays(existing))
    batch_df = frame("plays", *log_to_plays(incoming)).select(*PLAY_BATCH.names)
    for _ in range(2):
        log_df = play_log.upsert_plays(log_df, batch_df)
        assert_same_rows(log_df, arrow_table("plays", log_to_plays(expected)))


@given(LOGS, LOGS)
def test_backfill_is_insert_only_and_idempotent(frame, existing, archived):
    expected = {
        key: values | {"source": "native"} for key, values in archived.items()
    } | existing

    log_df = frame("plays", *log_to_plays(existing))
    archive_df = frame("plays", *log_to_plays(archived) * 2).withColumn(
        "file_path", lit("day.csv")
    )
    for _ in range(2):
        log_df = play_log.backfill_plays(log_df, archive_df)
        assert_same_rows(log_df, arrow_table("plays", log_to_plays(expected)))


def test_cursor_filter_keeps_precision_when_api_cursor_is_truncated_to_seconds(frame):
    polled_df = frame(
        "plays", *[play(f"2024-01-01 00:00:01.{millis}") for millis in (749, 750, 751)]
    )
    existing_df = frame("plays", play("2024-01-01 00:00:01.750"))
    cursors_df = play_log.ingest_cursor(existing_df, polled_df, as_of=at("2024-02-01"))
    assert collect_sorted_rows(cursors_df, "cursor_ms") == [(1704067201000,)]
    new_plays_df = play_log.plays_after_cursor(polled_df, cursors_df)
    assert collect_sorted_rows(new_plays_df, "played_at_utc") == [
        (at("2024-01-01 00:00:01.751"),)
    ]
