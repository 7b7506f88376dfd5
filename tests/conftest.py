import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from daybook.cli import main
from daybook.scratch import SHARED_FOLDER_SETTING
from daybook.session import build_session
from daybook.warehouse import Warehouse
from tests.awkward_data import generate_edge_case_datasets
from tests.support import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def sample_folder() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_datasets(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample, edge-case and empty input folders."""
    return request.getfixturevalue(f"{request.param}_folder")


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def run(
    warehouse: Warehouse, capsys: pytest.CaptureFixture
) -> Callable[..., tuple[int, str]]:
    """Provide a function that runs a CLI command on the test warehouse and returns its exit code and stdout."""

    def run_command(name: str, *options: object) -> tuple[int, str]:
        exit_code = main(
            [name, "--warehouse", warehouse.folder.location, *map(str, options)]
        )
        return exit_code, capsys.readouterr().out

    return run_command


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings: dict[str, str | None] = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def scratch(
    monkeypatch: pytest.MonkeyPatch, tmp_path: Path
) -> Callable[[], list[Path]]:
    """Isolate the test's scratch directory and return a function that lists the files remaining in it."""
    shared_dir = tmp_path / "shared"
    monkeypatch.setattr("daybook.scratch.shared_folder", lambda spark: str(shared_dir))
    return lambda: [path for path in shared_dir.rglob("*") if path.is_file()]
