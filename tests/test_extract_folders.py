"""Test reading directories of many small extract files. All files are synthetic."""

from playlog.sources import extracts
from tests.support import CSV_HEADER, collect_sorted_rows


def test_many_small_files_are_packed_into_few_partitions(spark, tmp_path):
    listeners = range(40 * max(spark.sparkContext.defaultParallelism, 4))
    for listener in listeners:
        (tmp_path / str(listener)).mkdir()
        (tmp_path / str(listener) / "plays.csv").write_text(CSV_HEADER)
    original_conf = spark.conf.getAll
    files_df = extracts.read_listener_files(spark, str(tmp_path))
    assert collect_sorted_rows(files_df) == [
        (listener, "plays.csv", CSV_HEADER) for listener in listeners
    ]
    assert files_df.rdd.getNumPartitions() <= len(listeners) / 40
    assert spark.conf.getAll == original_conf
