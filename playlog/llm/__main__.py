"""Command-line entry point: ``python -m playlog.llm --help``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from playlog.llm import queries
from playlog.session import build_session

QUERIES = (
    queries.bpe_round_trip,
    queries.token_counts,
    queries.licence_scan,
    queries.deduplicated_lines,
    queries.languages,
    queries.near_duplicates,
    queries.quality_scores,
    queries.packed_pieces,
    queries.nearest_vectors,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "playlog.llm", description="Text corpora on Apache Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        command = commands.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        command.add_argument("folder", help="the folder of the corpus's tables")
        command.add_argument(
            "--output", help="write Parquet to this new folder instead of showing"
        )
        if "tokenizers" in inspect.signature(query).parameters:
            command.add_argument(
                "--tokenizers", help="their folder; default: $TOKENIZER_DIR"
            )
        command.set_defaults(query=query)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a query on a corpus folder and preview the result or write it to Parquet."""
    args = vars(_build_parser().parse_args(argv))
    query = args.pop("query")
    output_path = args.pop("output")
    result_df = query(spark or build_session(), **args)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=False)


if __name__ == "__main__":
    main()
