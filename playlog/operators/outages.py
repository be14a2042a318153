"""Outage detection based on consecutive failed responses in a listener's feeds."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, left, lit, struct, to_date, when

from playlog.execution import materialize
from playlog.operators.joins import union_by_name
from playlog.operators.ranking import add_row_numbers_by_block
from playlog.operators.sequences import assign_run_numbers
from playlog.schemas import TEXT, record
from playlog.sources.responses import HTTP_FORBIDDEN, HTTP_UNAUTHORIZED, parse_responses

EXCERPT_CHARS = 200

_FEED_KEY = ["listener_id", "feed"]


def feed_outages(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Find runs of consecutive failed responses per listener in each of the named ``feeds``.

    A response fails unless its status is 200 and its payload is a JSON object. Duplicate rows count
    once. An outage is open until a response succeeds. ``needs_reauth`` is set if it is still open
    and its last failure was a 401 or 403.
    """
    responses = materialize(
        union_by_name(*[_classify_responses(df, name) for name, df in feeds.items()])
    )
    # A run is an outage together with the successes that follow it.
    run_conditions = {
        "run": lambda previous, current: previous["failed"] | ~current["failed"]
    }
    failed, event_time = col("failed"), col("at")
    last_failure = F.max(
        when(failed, struct("at", "page_no", "http_status", "excerpt"))
    )
    outages = materialize(
        assign_run_numbers(responses, _FEED_KEY, ["at", "page_no"], run_conditions)
        .groupBy(*_FEED_KEY, "run")
        .agg(
            F.min(event_time).alias("started_at"),
            count_if(failed).alias("failures"),
            last_failure["http_status"].alias("last_status"),
            last_failure["excerpt"].alias("excerpt"),
            F.min(when(~failed, event_time)).alias("recovered_at"),
        )
        .filter(col("failures") > 0)
    )
    is_auth_error = col("last_status").isin(HTTP_UNAUTHORIZED, HTTP_FORBIDDEN)
    return add_row_numbers_by_block(
        outages, "outage_no", _FEED_KEY, to_date("started_at"), ["run"]
    ).select(
        *_FEED_KEY,
        col("outage_no").cast("int"),
        *outages.drop(*_FEED_KEY, "run").columns,
        (col("recovered_at").isNull() & is_auth_error).alias("needs_reauth"),
    )


def alerts(outages: DataFrame) -> DataFrame:
    """Return open outages with a ``severity``. A 403 on the library feed is only a warning."""
    is_library_forbidden = (col("feed") == "library_responses") & (
        col("last_status") == HTTP_FORBIDDEN
    )
    open_outages = outages.filter(col("recovered_at").isNull()).drop("recovered_at")
    return open_outages.withColumn(
        "severity", when(is_library_forbidden, "warning").otherwise("error")
    )


def _classify_responses(responses: DataFrame, feed: str) -> DataFrame:
    failed = col("body").isNull()
    is_paginated = "page_no" in responses.columns
    outcomes = parse_responses(responses, record(id=TEXT)).select(
        "listener_id",
        lit(feed).alias("feed"),
        col("sync_started_at" if is_paginated else "fetched_at").alias("at"),
        (col("page_no") if is_paginated else lit(1)).alias("page_no"),
        "http_status",
        failed.alias("failed"),
        when(failed, left("payload", lit(EXCERPT_CHARS))).alias("excerpt"),
    )
    return outcomes.distinct()
