"""A Parquet table that supports streaming upserts without a full rewrite for every micro-batch."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from coppice.sources import filesystem
from coppice.sources.versions import find_latest_version, new_version

MANIFEST_FILE = "manifest.json"


class _Segment(NamedTuple):
    version: str
    size: int


@dataclass(frozen=True)
class ChangeLogTable:
    """A merge-on-read table stored as a small number of change segments, oldest first.

    Each batch publishes a version containing its changes and a segment manifest, so commits are atomic and replays
    are idempotent. When there are too many segments, the newest are compacted. An older segment is included only if
    the newer ones total at least half its size, so compaction cost scales with change volume rather than table size.

    Use a single instance for each run of a stream. It deletes the segments it wrote one compaction after they are
    superseded, which gives active readers time to finish. The few segments left by earlier runs are never deleted.

    Attributes:
        path: Root directory of the table.
        merge: Reduces rows to one per key, preserving the schema. It must be associative and
            commutative, like a sum or a maximum.
        max_segments: Maximum number of segments a reader may have to merge.
    """

    path: str
    merge: Callable[[DataFrame], DataFrame]
    max_segments: int = 16
    _own: filesystem.OwnFolders = field(
        default_factory=filesystem.OwnFolders, init=False, repr=False
    )

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch. Batch ids must be consecutive from 0, as provided by ``foreachBatch``."""
        spark = changes.sparkSession
        last_batch_id, segments = self._manifest(spark)
        if batch_id == last_batch_id:
            # A replayed batch must still be evaluated for the stream's state store to advance.
            changes.write.format("noop").mode("append").save()
            return
        if batch_id != last_batch_id + 1:
            raise ValueError(
                f"Batch {batch_id} can't follow {last_batch_id}; {self.path} is another stream's table."
            )

        segments = self._append(changes, segments, batch_id)
        if len(segments) > self.max_segments:
            start = len(segments) - 2
            while start and segments[start - 1].size <= 2 * sum(
                segment.size for segment in segments[start:]
            ):
                start -= 1
            compacted = self._append(
                self._merged(spark, segments[start:]), segments[:start], batch_id
            )
            self._own.remove_all_but(
                spark,
                [f"{self.path}/{segment.version}" for segment in segments + compacted],
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table as of the last committed batch."""
        _, segments = self._manifest(spark)
        if not segments:
            raise FileNotFoundError(f"No batch has reached {self.path} yet.")
        return self._merged(spark, segments)

    def _merged(self, spark: SparkSession, segments: Sequence[_Segment]) -> DataFrame:
        return self.merge(
            spark.read.parquet(
                *(f"{self.path}/{segment.version}/rows" for segment in segments)
            )
        )

    def _manifest(self, spark: SparkSession) -> tuple[int, list[_Segment]]:
        if not (version_dir := find_latest_version(spark, self.path)):
            return -1, []
        manifest = json.loads(
            filesystem.read_text(spark, f"{version_dir}/{MANIFEST_FILE}")
        )
        return manifest["last_batch"], [
            _Segment(*segment) for segment in manifest["segments"]
        ]

    def _append(
        self, df: DataFrame, existing: Sequence[_Segment], batch_id: int
    ) -> list[_Segment]:
        spark = df.sparkSession
        with new_version(spark, self.path, self._own.make) as version_dir:
            df.write.parquet(f"{version_dir}/rows")
            segments = [
                *existing,
                _Segment(
                    version_dir.rpartition("/")[2],
                    filesystem.folder_bytes(spark, version_dir),
                ),
            ]
            manifest = {"last_batch": batch_id, "segments": segments}
            filesystem.write_text(
                spark, f"{version_dir}/{MANIFEST_FILE}", json.dumps(manifest)
            )
        return segments
