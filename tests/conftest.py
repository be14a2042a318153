import pytest
from hypothesis import HealthCheck, Phase, settings

from playlog.schemas import INPUT_SCHEMAS
from playlog.session import build_session
from playlog.sources.tables import Layout
from playlog.sources.warehouse import Warehouse
from tests.support import arrow_table

# Each Hypothesis example runs a Spark job, so use a few examples with many values each.
settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        # Retry failed tasks, as a cluster would.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.driver.memory": "6g",
            "spark.buffer.pageSize": "1m",
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.ui.showConsoleProgress": "false",
            # Use neither UTC nor the listeners' zone, to expose session time zone dependencies.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a named input table's DataFrame from row dictionaries."""
    return lambda name, *rows: spark.createDataFrame(
        arrow_table(name, rows), INPUT_SCHEMAS[name]
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), Layout("day", buckets=2))
