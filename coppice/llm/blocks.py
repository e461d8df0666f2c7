"""Split a corpus into numbered blocks of rows, for operators that need corpus-wide lookups.

A corpus has too many windows to shuffle each as a Spark row tagged with its source. Instead, a block sends one
message to each *shard* of the key space, with the keys packed into a binary payload (the ``parcel`` column).
The shard sends one reply, and the block aligns it with its rows by recomputing the requested keys. Blocks are
materialized as a table, so a retried task sees the same rows in the same order. Rows are assigned to blocks in
input order, so key skew cannot produce an oversized block.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coppice.llm.arrays import (
    to_binary_array,
    run_start_mask,
    slices_by_size,
    from_binary_array,
)
from coppice.llm.frames import (
    Columns,
    column,
    columns_except,
    to_record_batch,
    release_memory,
    store,
    utf8_bytes,
)
from coppice.llm.text import Texts
from coppice.session import SHUFFLE_PARTITIONS

BLOCK_BYTES = 4 << 20

MESSAGE_SCHEMA = "block long, shard long, parcel binary"
MESSAGE_ARROW_SCHEMA = pa.schema(
    [("block", pa.int64()), ("shard", pa.int64()), ("parcel", pa.binary())]
)


class Block(NamedTuple):
    """One block's rows. ``ids`` holds 0 where ``has_id`` is false; ``carried`` holds the passthrough columns."""

    number: int
    ids: np.ndarray
    has_id: np.ndarray
    texts: Texts
    carried: pa.StructArray


@dataclass(frozen=True)
class Blocks:
    """A materialized table with one row per block of documents."""

    table: DataFrame
    carried: StructType
    count: int
    text_bytes: int
    block_bytes: int

    @classmethod
    def cut(
        cls,
        docs: DataFrame,
        id_column: str,
        text_column: str,
        block_bytes: int = BLOCK_BYTES,
    ) -> "Blocks":
        """Materialize ``docs`` in blocks of at most ``block_bytes`` of text. A longer document gets its own block."""
        rows = docs.select(
            column(id_column).cast("long").alias("id"),
            utf8_bytes(text_column).alias("text"),
            F.struct(*columns_except(docs, [text_column])).alias("carried"),
        )
        serialized = rows.mapInArrow(
            lambda batches: _serialize_blocks(batches, block_bytes),
            "text_bytes long, rows binary",
        )
        table = store(
            serialized.withColumn("block", F.monotonically_increasing_id()), "blocks"
        )
        count, text_bytes = table.agg(
            F.count("*"), F.zeroifnull(F.sum("text_bytes"))
        ).first()
        return cls(
            table.select("block", "rows"),
            rows.schema["carried"].dataType,
            count,
            text_bytes,
            block_bytes,
        )

    def shard_count(self, blocks_per_shard: int) -> int:
        """Return the number of shards needed for each to cover ``blocks_per_shard`` full blocks of text.

        The result is at least the number of shuffle partitions, to keep tasks from sitting idle.
        """
        min_shards = -(-self.text_bytes // (blocks_per_shard * self.block_bytes))
        return max(
            min_shards, int(self.table.sparkSession.conf.get(SHUFFLE_PARTITIONS))
        )

    def visit(
        self,
        compute: Callable[..., Columns],
        schema: str | StructType,
        *replies: DataFrame
    ) -> DataFrame:
        """Call ``compute(block, *payloads)`` on every block.

        Each DataFrame in ``replies`` supplies one byte array: the block's payloads concatenated in shard order.
        """
        spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        arrow_schema = to_arrow_schema(spark_schema)
        kinds = range(len(replies))

        def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, rows in zip(batch["block"], batch["rows"]):
                    yield to_record_batch(
                        compute(_unpack(block_id, rows)), arrow_schema
                    )

        def map_cogroup(block_table: pa.Table, messages: pa.Table) -> pa.Table:
            messages = messages.sort_by("shard")
            payloads = [
                from_binary_array(
                    messages["parcel"].filter(pc.equal(messages["kind"], kind))
                )[0]
                for kind in kinds
            ]
            columns = compute(
                _unpack(block_table["block"][0], block_table["rows"][0]), *payloads
            )
            return pa.Table.from_batches([to_record_batch(columns, arrow_schema)])

        if not replies:
            return self.table.mapInArrow(map_blocks, spark_schema)
        tagged = reduce(
            DataFrame.unionByName,
            (replies[kind].withColumn("kind", F.lit(kind)) for kind in kinds),
        )
        return (
            self.table.groupBy("block")
            .cogroup(tagged.groupBy("block"))
            .applyInArrow(map_cogroup, spark_schema)
        )

    def extend(
        self, compute: Callable[..., Columns], schema: str, *replies: DataFrame
    ) -> DataFrame:
        """Return the documents without the text column, adding the columns that ``compute`` returns per block."""
        added_schema = StructType.fromDDL(schema)
        replaced = {name.lower() for name in added_schema.names}
        passthrough = [
            F.col("carried")[name].alias(name)
            for name in self.carried.names
            if name.lower() not in replaced
        ]
        rows = self.visit(
            lambda block, *payloads: {
                **compute(block, *payloads),
                "carried": block.carried,
            },
            StructType(list(added_schema)).add("carried", self.carried),
            *replies,
        )
        return rows.select(*passthrough, *added_schema.names)


def build_messages(
    values: np.ndarray, *, block: np.ndarray | int, shard: np.ndarray | int
) -> Columns:
    """Pack values into one message per destination. Either ``block`` or ``shard`` is a scalar: the sender's id."""
    destinations = shard if np.ndim(shard) else block
    order = np.argsort(destinations, kind="stable")
    run_starts = np.flatnonzero(run_start_mask(destinations[order]))
    return {
        "block": np.broadcast_to(block, len(values))[order[run_starts]],
        "shard": np.broadcast_to(shard, len(values))[order[run_starts]],
        "parcel": to_binary_array(values[order], np.append(run_starts, len(values))),
    }


def group_batches_by_size(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[Sequence[pa.RecordBatch]]:
    """Yield batches in lists of about ``target_bytes`` bytes, so that a shard can reduce them incrementally."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


def _serialize_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        for row_slice in slices_by_size(sizes, block_bytes):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch[row_slice])
            yield pa.record_batch(
                {
                    "text_bytes": [int(sizes[row_slice].sum())],
                    "rows": [sink.getvalue().to_pybytes()],
                }
            )


def _unpack(block_id: pa.Scalar, serialized: pa.Scalar) -> Block:
    release_memory()
    rows = pa.ipc.open_stream(
        serialized.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
    has_id = rows["id"].is_valid().to_numpy(zero_copy_only=False)
    return Block(
        block_id.as_py(),
        rows["id"].fill_null(0).to_numpy(),
        has_id,
        Texts.of(rows["text"]),
        rows["carried"],
    )
