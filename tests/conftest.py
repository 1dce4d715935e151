"""Shared fixtures for the Spark session and job input datasets."""

from unittest.mock import patch

import pyarrow as pa
import pytest

from changeflow.operators.slicing import MIN_SLICE_ROWS_SETTING, SliceBoundaries
from changeflow.session import build_session
from tests.support.datasets import Dataset, arrow_schema, sample_folder, write_dataset
from tests.support.messy import generate_messy_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="messy,sf0.001",
        help="job inputs: folders under TEST_DATA_DIR, 'messy', 'messy:SEED' or 'empty'",
    )


def pytest_generate_tests(metafunc):
    if "dataset" in metafunc.fixturenames:
        names = metafunc.config.getoption("--tables").split(",")
        metafunc.parametrize("dataset", names, indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Some input timestamps fall in this zone's DST gap, which must not affect results.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from a DDL schema string and row tuples."""

    def create_df(ddl, rows):
        schema = arrow_schema(ddl)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(pa.Table.from_pylist(records, schema), ddl)

    return create_df


@pytest.fixture(scope="session")
def make_dataset(spark, tmp_path_factory):
    """Return a factory that writes rows to an input directory. Omitted tables are empty."""
    return lambda **tables: write_dataset(tmp_path_factory.mktemp("tables"), tables)


@pytest.fixture(scope="session")
def messy(make_dataset):
    return make_dataset(**generate_messy_tables(seed=0))


@pytest.fixture
def dataset(request, make_dataset):
    name, _, seed = request.param.partition(":")
    if name == "messy":
        return make_dataset(**generate_messy_tables(int(seed or 0)))
    if name == "empty":
        return make_dataset()
    return Dataset(sample_folder(name))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def tiny_slices(configure):
    """Lower the hot-key threshold to cover small inputs, and assert that slicing occurred."""
    configure({MIN_SLICE_ROWS_SETTING: "4"})
    with patch.object(
        SliceBoundaries, "split", autospec=True, side_effect=SliceBoundaries.split
    ) as split_spy:
        yield
    split_spy.assert_called()
