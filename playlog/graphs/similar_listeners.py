"""Find listeners with similar artist sets using a set-similarity join with prefix filtering.

Each listener's artists are sorted from rarest to most popular. Two sets can only meet the threshold
if their first two shared artists fall in the prefix of both, leaving a long enough suffix. A single
artist is used as the join key only if its audience is small relative to the set size. Popular
artists are combined with a second artist into a composite key. There are no false negatives.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
    pmod,
    when,
)

from playlog.execution import materialize, run_concurrently
from playlog.graphs.similar_artists import get_listener_artists
from playlog.operators.joins import join_skewed, join_salted, union_by_name
from playlog.operators.ranking import add_row_numbers_by_block

MIN_SIMILARITY = Fraction(1, 5)
MIN_ARTISTS = 10

# An artist counts as popular for a set if their audience exceeds this multiple of the set size.
_POPULAR = 2
_BLOCKS_PER_AUDIENCE = 16
_PAIR_COLUMNS = ["listener_id", "other_id", "both_sizes"]


def similar_listeners(
    activity: DataFrame,
    min_similarity: Fraction = MIN_SIMILARITY,
    min_artists: int = MIN_ARTISTS,
) -> DataFrame:
    """Return all listener pairs with a Jaccard similarity of at least ``min_similarity``.

    Listeners with fewer than ``min_artists`` artists are excluded.
    """
    ranked = materialize(
        _rank_artists_by_rarity(
            materialize(get_listener_artists(activity)), min_artists
        )
    )
    candidates = materialize(
        _generate_candidate_pairs(ranked, min_similarity, min_artists)
    )

    other_artists = ranked.select(col("listener_id").alias("other_id"), "artist_id")
    suffix_matches = (
        join_skewed(candidates, ranked, ["listener_id"])
        .filter(col("rest") < col("unchecked"))
        .join(other_artists, ["other_id", "artist_id"], "left_semi")
        .select(*_PAIR_COLUMNS, lit(1).alias("matches"))
    )
    shared = col("shared_artists")
    return (
        suffix_matches.unionByName(candidates.select(*_PAIR_COLUMNS, "matches"))
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("matches").alias("shared_artists"))
        .filter(_meets_similarity_threshold(shared, col("both_sizes"), min_similarity))
        .select(
            least("listener_id", "other_id").alias("listener_id"),
            greatest("listener_id", "other_id").alias("other_listener_id"),
            shared,
            (shared / (col("both_sizes") - shared)).alias("similarity"),
        )
    )


def _meets_similarity_threshold(
    shared: Column, total_size: Column, threshold: Fraction
) -> Column:
    """Check Jaccard similarity with integer arithmetic, so pairs exactly at the threshold pass."""
    return shared * threshold.denominator >= (total_size - shared) * threshold.numerator


def _rank_artists_by_rarity(listener_artists: DataFrame, min_artists: int) -> DataFrame:
    """Add each listener's set ``size`` and the suffix length after each artist (``rest``)."""
    set_sizes = listener_artists.groupBy("listener_id").agg(count("*").alias("size"))
    rarity_block = col("audience") * _BLOCKS_PER_AUDIENCE + pmod(
        F.hash("artist_id"), lit(_BLOCKS_PER_AUDIENCE)
    )
    ranked = add_row_numbers_by_block(
        listener_artists, "position", ["listener_id"], rarity_block, ["artist_id"]
    )
    return (
        join_skewed(
            ranked, set_sizes.filter(col("size") >= min_artists), ["listener_id"]
        )
        .filter(col("audience") > 1)
        .select(
            *listener_artists.columns,
            "size",
            (col("size") - col("position")).alias("rest")
        )
    )


def _generate_candidate_pairs(
    ranked: DataFrame, threshold: Fraction, min_artists: int
) -> DataFrame:
    """Return the listener pairs that could meet the threshold, with the smaller set first.

    ``matches`` counts the shared artists found in the prefixes. ``unchecked`` is the number of
    artists in the smaller set that follow the last counted match and still need verification.
    """
    # Require two prefix matches whenever a single shared artist cannot meet the threshold.
    min_matches = 2 if Fraction(1, 2 * min_artists - 1) < threshold else 1
    size, audience = col("size"), col("audience")

    def is_in_prefix(match_number: int, as_smaller: bool) -> Column:
        """Check whether an artist can be the ``match_number``-th match with any similar set."""
        max_overlap = col("rest") + match_number
        other_size = (
            size if as_smaller else greatest(least(max_overlap, size), lit(min_artists))
        )
        return _meets_similarity_threshold(max_overlap, size + other_size, threshold)

    def build_artist_pairs(prefixes: DataFrame, as_smaller: bool) -> DataFrame:
        next_artists = prefixes.select("listener_id", "artist_id", "rest").toDF(
            "listener_id", "next", "after"
        )
        pairs = join_skewed(
            prefixes.filter(is_in_prefix(1, as_smaller)), next_artists, ["listener_id"]
        )
        return materialize(pairs.filter(col("after") < col("rest")))

    def join_prefixes(
        smaller: DataFrame, larger: DataFrame, *join_keys: str
    ) -> DataFrame:
        column_mapping = {
            "listener_id": "other_id",
            "size": "other_size",
            "rest": "other_rest",
        }
        other_prefixes = larger.select(*join_keys, *column_mapping).withColumnsRenamed(
            column_mapping
        )
        return join_salted(smaller, other_prefixes, join_keys)

    # Popularity is relative to the smaller set, so the larger side must cover its possible sizes.
    is_popular = (audience > _POPULAR * size) & (min_matches == 2)
    min_other_size = floor(size * threshold.numerator / threshold.denominator)
    may_be_popular = (audience > _POPULAR * min_other_size) & (min_matches == 2)
    smaller, larger = (
        ranked.filter(is_in_prefix(min_matches, as_smaller))
        for as_smaller in (True, False)
    )
    single_key_matches, composite_key_matches = run_concurrently(
        ranked.sparkSession,
        lambda: join_prefixes(
            smaller.filter(~is_popular), larger.filter(~is_popular), "artist_id"
        ),
        lambda: join_prefixes(
            build_artist_pairs(smaller.filter(is_popular), as_smaller=True),
            build_artist_pairs(larger.filter(may_be_popular), as_smaller=False),
            "artist_id",
            "next",
        ),
    )

    is_canonical_order = (size < col("other_size")) | (
        (size == col("other_size")) & (col("listener_id") < col("other_id"))
    )
    max_suffix_overlap = least("rest", "other_rest")
    total_size = col("both_sizes")
    is_single_key = col("next").isNull()

    def count_unchecked(suffix_length: Column) -> Column:
        """Return the suffix length after the last counted match.

        Only single-key matches are counted here; popular artists sort after them.
        """
        return coalesce(
            F.min(when(is_single_key, suffix_length)), F.max(suffix_length) + 1
        )

    popular_prefix_flags = (
        smaller.filter(is_popular)
        .select("listener_id", lit(1).alias("hope"))
        .distinct()
    )
    pairs = (
        union_by_name(single_key_matches, composite_key_matches)
        .withColumn("both_sizes", size + col("other_size"))
        .filter(
            is_canonical_order
            & _meets_similarity_threshold(
                max_suffix_overlap + min_matches, total_size, threshold
            )
        )
        .groupBy(*_PAIR_COLUMNS)
        .agg(
            count_if(is_single_key).alias("matches"),
            count_unchecked(max_suffix_overlap).alias("room"),
            count_unchecked(col("rest")).alias("unchecked"),
        )
        .filter(
            _meets_similarity_threshold(
                col("matches") + col("room"), total_size, threshold
            )
        )
    )
    return (
        join_skewed(pairs, popular_prefix_flags, ["listener_id"], "left")
        .filter((col("matches") >= min_matches) | col("hope").isNotNull())
        .drop("hope")
    )
