"""The warehouse directory where jobs store tables, the archive, quarantined rows and outputs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from playlog import schemas
from playlog.schemas import LONG, PLAY_KEY, SAVED_TRACK_KEY, TEXT, TIME, extend_schema
from playlog.sources import files
from playlog.sources.inputs import create_empty_df
from playlog.sources.screening import REJECTS
from playlog.sources.tables import (
    Layout,
    VersionPointer,
    Table,
    TableSpec,
    new_folder_name,
)

# The extra lineage columns identify a row's source response or file, which also lets responses
# arrive out of order. They are null for rows loaded any other way.
PLAYS = TableSpec(
    "plays",
    extend_schema(
        schemas.PLAYS, polled_at=TIME, archive_path=TEXT, batch_written_at=TIME
    ),
    PLAY_KEY,
    "played_at_utc",
    stated_date="played_date_utc",
    alike_by="artist_id",
)
GENRES = TableSpec(
    "genres",
    extend_schema(schemas.GENRES, first_fetched_at=TIME, first_listener_id=LONG),
    ["artist_id"],
    "artist_id",
)
SAVED_TRACKS = TableSpec(
    "saved_tracks", schemas.SAVED_TRACKS, SAVED_TRACK_KEY, "listener_id"
)
EXCLUDED_PLAYS = TableSpec(
    "excluded_plays", schemas.EXCLUDED_PLAYS, PLAY_KEY, "listener_id"
)

BASE_TABLES = (PLAYS, GENRES, SAVED_TRACKS, EXCLUDED_PLAYS)


@dataclass(frozen=True)
class Warehouse:
    """A root directory on storage shared by all executors. It does not have to exist yet."""

    spark: SparkSession
    root: str
    layout: Layout = Layout()

    @property
    def archive_path(self) -> str:
        """The path of the dated CSV archive, from which the play log can be rebuilt."""
        return f"{self.root}/archive"

    def table(self, spec: TableSpec) -> Table:
        """Open the latest version of a table."""
        return Table(self.spark, f"{self.root}/tables/{spec.name}", spec, self.layout)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the latest version of a table, omitting the lineage columns of base tables."""
        return (
            self.table(spec)
            .read()
            .select(*schemas.INPUT_SCHEMAS.get(spec.name, spec.schema).names)
        )

    def quarantine(self, feed: str, rejected_df: DataFrame) -> int:
        """Quarantine rejected rows for inspection and return the number written."""
        observation = Observation()
        observed_df = rejected_df.select(*REJECTS.names).observe(
            observation, count("*").alias("rows")
        )
        observed_df.write.mode("append").parquet(self._quarantine_path(feed))
        return observation.get["rows"]

    def quarantined(self, feed: str) -> DataFrame:
        """Read the deduplicated rows rejected from ``feed``."""
        path = self._quarantine_path(feed)
        if not files.exists(self.spark, path):
            return create_empty_df(self.spark, REJECTS)
        return self.spark.read.schema(REJECTS).parquet(path).distinct()

    def deliver(self, name: str, write_fn: Callable[[str], object]) -> str:
        """Call ``write_fn`` on a new folder, publish it as output ``name`` and return its path."""
        pointer = VersionPointer(self.spark, f"{self.root}/{name}")
        folder = new_folder_name()
        write_fn(f"{self.root}/{name}/{folder}")
        pointer.advance(folder=folder)
        return f"{self.root}/{name}/{folder}"

    def delivered(self, name: str) -> str | None:
        """Return the path of the latest committed version of output ``name``, if any."""
        folder = VersionPointer(self.spark, f"{self.root}/{name}").record.get("folder")
        return folder and f"{self.root}/{name}/{folder}"

    def deliver_rows(self, name: str, df: DataFrame) -> DataFrame:
        """Publish ``df`` as Parquet and read it back from the written files."""
        return self.spark.read.schema(df.schema).parquet(
            self.deliver(name, df.write.parquet)
        )

    def unused_folders(self) -> list[str]:
        """List table and output folders no current pointer references, for the caller to expire."""
        pointer_dirs = files.matches(self.spark, f"{self.root}/{{*,tables/*}}/_current")
        pointers = [
            VersionPointer(self.spark, path.removesuffix("/_current"))
            for path in pointer_dirs
        ]
        return [folder for pointer in pointers for folder in pointer.unused_folders()]

    def _quarantine_path(self, feed: str) -> str:
        return f"{self.root}/quarantine/{feed}"
