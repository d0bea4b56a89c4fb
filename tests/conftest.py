from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

import pytest
from pyspark.sql import SparkSession

from closebook import Warehouse
from closebook.session import create_session
from tests import samples
from tests.support import query, shared_tables_dir


@dataclass(frozen=True)
class Sample:
    """A source directory and the rows of its tables."""

    source: str
    tables: samples.Tables


@pytest.fixture(scope="session")
def checkpoint_folder(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("checkpoints"))


@pytest.fixture(scope="session")
def spark(tmp_path_factory, checkpoint_folder) -> Iterator[SparkSession]:
    session = create_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": checkpoint_folder,
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a large UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Override Spark session settings for the duration of a test."""
    original_settings = {}

    def set_conf(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure) -> None:
    """Disable AQE partition coalescing so small shuffles use all partitions, as large ones do."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def dying_commits(monkeypatch) -> Callable[..., AbstractContextManager]:
    """Provide a context that injects and expects a failure before or after the first commit."""
    original_commit = Warehouse.commit

    @contextmanager
    def inject_commit_failure(after_committing: bool = False) -> Iterator[None]:
        def fail_commit(warehouse: Warehouse) -> None:
            if after_committing:
                original_commit(warehouse)
            raise RuntimeError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Warehouse, "commit", fail_commit)
            yield

    return inject_commit_failure


@pytest.fixture
def make_source(tmp_path_factory) -> Callable[..., str]:
    """Provide a factory that writes the clean tables, with any overrides, and returns the path."""

    def create_source(**table_overrides: list[dict]) -> str:
        folder = tmp_path_factory.mktemp("source")
        return samples.write_source(folder, samples.clean_tables() | table_overrides)

    return create_source


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> Sample:
    tables = samples.dirty_tables()
    return Sample(
        samples.write_source(tmp_path_factory.mktemp("awkward"), tables), tables
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Sample:
    tables = {name: [] for name in samples.TABLES}
    return Sample(
        samples.write_source(tmp_path_factory.mktemp("empty"), tables), tables
    )


@pytest.fixture(scope="session")
def generated() -> Sample:
    source = shared_tables_dir("sf0.01")
    return Sample(
        source, {name: query(source, f"FROM {name}") for name in samples.TABLES}
    )


@pytest.fixture(params=["generated", "awkward", "empty"])
def sample(request) -> Sample:
    """Parametrize a test over the generated, dirty and empty datasets."""
    return request.getfixturevalue(request.param)
