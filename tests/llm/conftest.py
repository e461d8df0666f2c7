import os

import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle


@pytest.fixture(scope="package", autouse=True)
def tasks_need_no_installed_package():
    """Fail if a task closure references a library module that is not serialized with it."""
    original_reducer = cloudpickle.Pickler.reducer_override

    def validate_and_reduce(pickler, value):
        module = str(getattr(value, "__module__", ""))
        assert module.startswith("coppice.llm") or not module.startswith(
            "coppice"
        ), value
        return original_reducer(pickler, value)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cloudpickle.Pickler, "reducer_override", validate_and_reduce)
        yield


@pytest.fixture(scope="session")
def given_documents(small_tables):
    table = pq.read_table(f"{small_tables}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def large_tables(small_tables):
    return os.path.join(os.path.dirname(small_tables), "sf0.1")


@pytest.fixture(scope="session")
def vocabularies():
    return os.environ.get("TOKENIZER_DIR") or pytest.fail(
        "Set TOKENIZER_DIR to the folder of vocabulary files."
    )


@pytest.fixture
def small_batches(spark):
    """Reduce the Arrow batch size so that groups span multiple batches."""
    config_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(config_key, 7)
    yield
    spark.conf.unset(config_key)
