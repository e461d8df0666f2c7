"""DataFrame steps that the corpus operators share."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextvars import ContextVar, copy_context
from functools import wraps
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coppice.functions.values import quoted
from coppice.llm.arrays import run_start_mask, slices_by_size
from coppice.sources.filesystem import OwnFolders
from coppice.sources.workspace import materialize, new_path, write_table

Columns = Mapping[str, np.ndarray | pa.Array | list]
Built = TypeVar("Built")

CHUNK_BYTES = 1 << 19
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_step_folders: ContextVar[OwnFolders | None] = ContextVar("step_folders", default=None)


def column(name: str) -> Column:
    """The column of exactly this name."""
    return F.col(quoted(name))


def utf8_bytes(name: str) -> Column:
    """A text column's bytes, with null as the empty text."""
    return F.coalesce(column(name).cast("string"), F.lit("")).cast("binary")


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """All other columns. Like Spark, this takes no notice of the names' case."""
    excluded = {name.lower() for name in names}
    return [column(name) for name in df.columns if name.lower() not in excluded]


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Named arrays as a batch of exactly the types that Spark expects."""
    arrays = [columns[field.name] for field in schema]
    return pa.RecordBatch.from_arrays(
        [
            (
                array.cast(field.type)
                if isinstance(array, pa.Array)
                else pa.array(array, field.type)
            )
            for array, field in zip(arrays, schema)
        ],
        schema=schema,
    )


def release_memory() -> None:
    """Hand back what Arrow keeps of earlier batches. Workers are reused, so it would add to every later peak."""
    pa.default_memory_pool().release_unused()


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Compute ``df`` once into a table in the shared folder, and free the shuffle files that led to it.

    Spark would otherwise keep those files until a garbage collection, so a job of several steps would need
    the disk of all its steps at once. The table lasts as long as the application, or the ``frees_its_steps`` call.
    """
    spark = df.sparkSession
    folders = _step_folders.get()
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        if folders is None:
            return materialize(df, purpose)
        folders.make(spark, folder := new_path(spark, purpose))
        return write_table(df, f"{folder}/table")
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, before)


def frees_its_steps(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make an operator store its result, and then remove the tables that it stored on the way."""

    @wraps(operator)
    def run(df: DataFrame, *arguments, **options) -> DataFrame:
        folders = OwnFolders()
        inner = copy_context()
        inner.run(_step_folders.set, folders)
        try:
            return store(
                inner.run(operator, df, *arguments, **options), operator.__name__
            )
        finally:
            folders.remove_all_but(df.sparkSession, ())

    return run


def once_per_worker(
    spark: SparkSession, build: Callable[[Any], Built], source: Any
) -> Callable[[], Built]:
    """Broadcast ``source``, whose size the caller has checked, and let tasks ask for ``build(source)``.

    A Python worker keeps a broadcast value from task to task, and with it what was built and has been learnt since.
    """
    shared = spark.sparkContext.broadcast({"source": source})

    def built() -> Built:
        if "built" not in (held := shared.value):
            held["built"] = build(held["source"])
        return held["built"]

    return built


def with_text_columns(
    df: DataFrame,
    text_column: str,
    schema: str,
    start_task: Callable[[], Callable[[pa.Array], Columns]],
    portion_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns of ``schema``, computed from each whole text; they replace columns of the same names.

    Every task calls ``start_task`` once, and what that returns on about ``portion_bytes`` of texts at a time.
    Only the text enters Python, and nothing is shuffled.
    """
    fields = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(fields)

    def derive(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = start_task()
        for texts in batches:
            release_memory()
            for portion in slices_by_size(
                pc.binary_length(texts).to_numpy(), portion_bytes
            ):
                yield to_record_batch(
                    compute(texts[portion]), arrow_schema
                ).to_struct_array()

    # Catalyst would otherwise copy the call into any later filter on its result.
    evaluated_once = F.arrow_udf(derive, fields).asNondeterministic()
    kept = F.struct(*columns_except(df, fields.names)).alias("kept")
    return df.select(
        kept, evaluated_once(utf8_bytes(text_column)).alias("added")
    ).select("kept.*", "added.*")


def map_groups(
    df: DataFrame,
    key: Sequence[str],
    schema: str,
    compute: Callable[[pa.RecordBatch, np.ndarray], Columns],
) -> DataFrame:
    """Call ``compute(rows, offsets)`` on many whole groups at a time. The caller must bound a group's size.

    With millions of tiny groups this is far cheaper than ``applyInArrow``. The key columns are non-null numbers.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unfinished = []
        for batch in batches:
            rows = pa.concat_batches([*unfinished, batch])
            starts = np.flatnonzero(
                np.any([run_start_mask(rows[name].to_numpy()) for name in key], axis=0)
            )
            if len(starts) > 1:
                yield to_record_batch(compute(rows[: starts[-1]], starts), arrow_schema)
            unfinished = [rows[starts[-1] :]]
        for rows in unfinished:
            yield to_record_batch(compute(rows, np.array([0, len(rows)])), arrow_schema)

    return df.repartition(*key).sortWithinPartitions(*key).mapInArrow(run, schema)
