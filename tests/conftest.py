import os

import pytest
from pyspark.sql import SparkSession

from tests import made_up
from tests.made_up import make_csv_line


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    with builder.getOrCreate() as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


def _test_data_dir(scale_factor: str) -> str:
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(data_dir, scale_factor)


@pytest.fixture(scope="session")
def small_tables():
    return _test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return _test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("odd"), made_up.odd_tables())


@pytest.fixture(scope="session")
def learnable_tables(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("learnable"),
        {"cover_cells": made_up.make_learnable_cells()},
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    """Write a dataset in which every table is empty except for the saved models."""
    tables = {
        name: table if name == "tree_nodes" else table[:0]
        for name, table in made_up.odd_tables().items()
    }
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture
def no_automatic_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def delivery(tmp_path):
    # The malformed lines are synthetic test data.
    input_dir = tmp_path / "delivery"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(
        "\n".join(
            [
                "header",
                make_csv_line(),
                "",
                make_csv_line(slope="steep"),
                make_csv_line(),
            ]
        )
    )
    (input_dir / "b.csv").write_text(
        "\n".join(
            [make_csv_line(), "1,2", make_csv_line(soil=39, slope="NA", cover_type=9)]
        )
    )
    return str(input_dir)
