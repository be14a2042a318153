"""Matching of imported plays, which often have only inexact names, to known tracks and plays."""

from datetime import timedelta
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    levenshtein,
    map_from_entries,
    sequence,
    struct,
    when,
    xxhash64,
)

from playlog.execution import materialize
from playlog.functions.text import normalize_name
from playlog.functions.times import interval_literal, seconds_between, time_bucket
from playlog.operators.joins import join_skewed
from playlog.operators.ranking import first_per_key, build_descending_order
from playlog.operators.sequences import with_nearest_events
from playlog.schemas import SOURCE_IMPORT, SOURCE_NATIVE, PLAY_KEY

DUPLICATE_TOLERANCE = timedelta(seconds=30)

_DAY = timedelta(days=1)
_MAX_EDIT_DISTANCE = 2
_NUM_SEGMENTS = _MAX_EDIT_DISTANCE + 2
_NAME_COLUMNS = ["artist", "title"]
_TRACK_DETAILS = (
    "song_duration_ms song_link album_art_link album_name album_id artist_id".split()
)


def find_cross_source_duplicates(
    plays: DataFrame, tolerance: timedelta = DUPLICATE_TOLERANCE
) -> DataFrame:
    """Find imported plays that duplicate a polled play by title, each with its nearest match."""
    played_at = col("played_at_utc")
    day_key = ["listener_id", "day"]
    imported, polled = (
        plays.filter(col("source") == source)
        for source in (SOURCE_IMPORT, SOURCE_NATIVE)
    )
    # Imported history mostly predates polling, so prefiltering by day avoids sorting most plays.
    candidate_days = sequence(
        *(
            time_bucket(played_at + interval_literal(offset), _DAY)
            for offset in (-tolerance, tolerance)
        )
    )
    import_days = imported.select(
        "listener_id", explode(candidate_days).alias("day")
    ).distinct()
    polled = polled.withColumn("day", time_bucket(played_at, _DAY)).join(
        import_days, day_key, "left_semi"
    )

    title = normalize_name("song_name").alias("title")
    normalized_dfs = (df.select(*PLAY_KEY, title) for df in (imported, polled))
    with_nearest = with_nearest_events(
        *normalized_dfs, ["listener_id", "title"], "played_at_utc", tolerance
    )
    before = col("before.played_at_utc")
    after = col("after.played_at_utc")
    nearest = when(
        before.isNull() | (after - played_at < played_at - before), after
    ).otherwise(before)
    return (
        with_nearest.withColumn(
            "native_played_at_utc", when(col("title").isNotNull(), nearest)
        )
        .filter(col("native_played_at_utc").isNotNull())
        .select(*PLAY_KEY, "native_played_at_utc")
        .withColumn(
            "offset_seconds", seconds_between(col("native_played_at_utc"), played_at)
        )
    )


def match_imported_plays(plays: DataFrame) -> DataFrame:
    """Find a track id for every imported play that lacks one.

    Candidates are tracks with an id, from any listener, with the same artist name and a title within
    edit distance 2, ignoring case and extra spaces. They rank by edit distance, then by most plays.
    """
    artist = normalize_name("artist_name")
    title = normalize_name("song_name")
    normalized_names = [artist.alias("artist"), title.alias("title")]
    has_track_id = col("track_id").isNotNull()
    unmatched = materialize(
        plays.filter((col("source") == SOURCE_IMPORT) & ~has_track_id).select(
            *PLAY_KEY, *normalized_names
        )
    )
    track_counts = (
        plays.filter(has_track_id)
        .groupBy("artist_name", "song_name", "track_id")
        .count()
        .groupBy(*normalized_names, "track_id")
        .agg(F.sum("count").alias("plays"))
    )
    catalogue = first_per_key(
        track_counts, _NAME_COLUMNS, build_descending_order("plays", "track_id")
    )
    candidates = _fuzzy_match_titles(
        unmatched.select(*_NAME_COLUMNS).dropna().distinct(), catalogue
    )
    best_matches = first_per_key(
        candidates,
        _NAME_COLUMNS,
        ["edits", *build_descending_order("plays", "track_id")],
    )
    # Both sides grow with the play log, so use a sort-merge join rather than a broadcast.
    return join_skewed(
        unmatched, best_matches.hint("merge"), _NAME_COLUMNS, "left"
    ).select(*PLAY_KEY, col("track_id").alias("matched_track_id"), "edits")


def enrich_imported_plays(plays: DataFrame) -> DataFrame:
    """Return the imported plays matched by :func:`match_imported_plays`, with their track id.

    Missing details are filled with the most frequent value among that track's plays, with ties
    broken by the smallest value. Only positive durations are considered.
    """
    matches = (
        match_imported_plays(plays)
        .dropna()
        .withColumnRenamed("matched_track_id", "track_id")
    )
    unidentified = plays.filter(
        (col("source") == SOURCE_IMPORT) & col("track_id").isNull()
    )
    matched_plays = materialize(unidentified.drop("track_id").join(matches, PLAY_KEY))

    duration = col("song_duration_ms")
    detail_variants = (
        join_skewed(
            plays,
            matched_plays.select("track_id").distinct(),
            ["track_id"],
            "left_semi",
        )
        .withColumn("song_duration_ms", when(duration > 0, duration).cast("string"))
        .groupBy("track_id", *_TRACK_DETAILS)
        .count()
    )
    value_counts = (
        detail_variants.unpivot(
            ["track_id", "count"], _TRACK_DETAILS, "detail", "value"
        )
        .dropna()
        .groupBy("track_id", "detail", "value")
        .agg(F.sum("count").alias("plays"))
    )
    num_digits = when(col("detail") == "song_duration_ms", F.length("value"))
    detail_modes = (
        first_per_key(
            value_counts, ["track_id", "detail"], [desc("plays"), num_digits, "value"]
        )
        .groupBy("track_id")
        .agg(map_from_entries(collect_list(struct("detail", "value"))).alias("usual"))
    )
    filled_columns = {
        name: coalesce(name, col("usual")[name].cast(plays.schema[name].dataType))
        for name in _TRACK_DETAILS
    }
    return (
        join_skewed(matched_plays, detail_modes, ["track_id"], "left")
        .withColumns(filled_columns)
        .select(*plays.columns)
    )


def find_polled_track_duplicates(
    imported: DataFrame, plays: DataFrame, tolerance: timedelta = DUPLICATE_TOLERANCE
) -> DataFrame:
    """Return keys of ``imported`` plays that duplicate a polled play within ``tolerance``."""
    track_key = ["listener_id", "track_id"]
    imported = imported.select(*PLAY_KEY, "track_id").dropna()
    polled = plays.filter(col("source") == SOURCE_NATIVE).select(*imported.columns)
    polled = join_skewed(
        polled, imported.select(*track_key).distinct(), track_key, "left_semi"
    )
    with_nearest = with_nearest_events(
        imported, polled, track_key, "played_at_utc", tolerance
    )
    return with_nearest.filter(coalesce("before", "after").isNotNull()).select(
        *PLAY_KEY
    )


def _fuzzy_match_titles(query_titles: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Match titles by the same artist within edit distance 2, without comparing every pair.

    Each catalogue title is split into four segments. Two edits affect at most two segments, so the
    other two appear unchanged, at a bounded offset, in any matching title. Using segment pairs as a
    blocking key finds every match, and edit distance is computed only for the candidate pairs.
    """
    segment_pairs = list(combinations(range(_NUM_SEGMENTS), 2))
    offset_range = range(-_MAX_EDIT_DISTANCE, _MAX_EDIT_DISTANCE + 1)
    alignments = [
        (first, second, *offsets)
        for first, second in segment_pairs
        for offsets in product(offset_range, repeat=3)
        if _is_feasible_alignment(first, second, *offsets)
    ]
    catalogue_signatures = _with_signatures(
        catalogue, [(*pair, 0, 0, 0) for pair in segment_pairs]
    )
    # Force a sort-merge join: Spark estimates both sides at their pre-explode size, and would
    # broadcast a table dozens of times larger than its estimate.
    return (
        _with_signatures(query_titles, alignments)
        .hint("merge")
        .join(
            catalogue_signatures.withColumnRenamed("title", "known_title"),
            ["artist", "signature"],
        )
        .withColumn("edits", levenshtein("title", "known_title", _MAX_EDIT_DISTANCE))
        .filter(col("edits") >= 0)
    )


def _is_feasible_alignment(
    first: int, second: int, first_shift: int, second_shift: int, length_delta: int
) -> bool:
    """Check whether up to two edits in other segments can produce these shifts and length delta."""
    gap_deltas = [first_shift, second_shift - first_shift, length_delta - second_shift]
    gap_sizes = [first, second - first - 1, _NUM_SEGMENTS - second - 1]
    edits_fit_gaps = all(
        gap_size or not delta for delta, gap_size in zip(gap_deltas, gap_sizes)
    )
    return edits_fit_gaps and sum(map(abs, gap_deltas)) <= _MAX_EDIT_DISTANCE


def _with_signatures(titles: DataFrame, alignments: list[tuple[int, ...]]) -> DataFrame:
    """Return a row per title and alignment, hashing the implied catalogue length and segments."""
    first, second, first_shift, second_shift, length_delta = (
        col("placement")[i] for i in range(5)
    )
    length = F.length("title") - length_delta

    def extract_segment(index: Column, shift: Column) -> Column:
        start, end = (
            floor(length * n / _NUM_SEGMENTS).cast("int") for n in (index, index + 1)
        )
        return col("title").substr(start + shift + 1, end - start)

    segments = extract_segment(first, first_shift), extract_segment(
        second, second_shift
    )
    alignment_array = expr(
        f"array({', '.join(f'array{alignment}' for alignment in alignments)})"
    )
    return titles.withColumn("placement", explode(alignment_array)).select(
        *titles.columns, xxhash64(length, first, second, *segments).alias("signature")
    )
