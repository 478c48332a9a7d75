"""A Parquet table with one row per key that supports streaming upserts.

The table is merge-on-read, combining a snapshot with the change batches written after it::

    data/<name>/             one Parquet directory per snapshot or change batch
    revisions/<number>.json  manifest of the table's directories; the highest number is current
    latest                   a recent revision number, used as a hint to avoid listing them all

An upsert writes only its own rows, so its cost is independent of table size. It is committed when
its revision file is created, so readers in any session see only complete batches.
"""

from __future__ import annotations

import dataclasses
import json
import posixpath
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from kerbside.functions.general import null_as_false
from kerbside.schemas import BOOLEAN, LONG, enforce_schema, build_schema
from kerbside.sources import filesystem
from kerbside.sources.folders import BatchId, read_folders

# Tombstone flag: upserting a row with this column set to true deletes its key.
DELETED_COLUMN = "_deleted"
_REVISION_COLUMN = "_revision"


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer committed first. The failed write has no effect."""


@dataclass(frozen=True)
class Revision:
    """The manifest for one version of a table.

    ``snapshot`` and ``changes`` name directories under ``data``. Until a snapshot exists, ``dump``
    may point to external base data. ``streams`` maps each stream to its last committed batch.
    """

    number: int = 0
    dump: str | None = None
    snapshot: str | None = None
    changes: Sequence[str] = ()
    streams: Mapping[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class KeyedTable:
    """A table whose ``key`` columns form a unique, non-null primary key.

    Duplicate keys resolve to the row with the highest ``precedence`` values, then the latest write.
    Once ``max_batches`` change batches accumulate, the next upsert compacts them to keep reads fast
    for long-running streams. Only one writer at a time is supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: tuple[str, ...]
    precedence: tuple[str, ...] = ()
    max_batches: int = 30

    def exists(self) -> bool:
        """Return whether the table exists."""
        return self._newest_file() is not None

    def require(self) -> KeyedTable:
        """Return the table, raising ``FileNotFoundError`` if it does not exist."""
        self.revision()
        return self

    def revision(self) -> Revision:
        """Return the current revision, raising ``FileNotFoundError`` if the table is missing."""
        latest_path = self._newest_file()
        if latest_path is None:
            raise FileNotFoundError(
                f"there is no table at {self.path}; create it first"
            )
        return Revision(**json.loads(filesystem.read_text(self.spark, latest_path)))

    def create(self, rows: DataFrame | None = None) -> KeyedTable:
        """Create the table, either empty or from rows with unique keys."""
        self._require_absent()
        snapshot_name = (
            None if rows is None else self._write(self._complete(rows, self.schema))
        )
        self._commit(Revision(), snapshot=snapshot_name)
        return self

    def create_over(self, dump_path: str) -> KeyedTable:
        """Create the table on top of existing Parquet data with unique keys, without copying it.

        The dump is never modified and must stay in place until the table has been compacted.
        Upserted rows always take precedence over rows in the dump.
        """
        self._require_absent()
        if not filesystem.exists(self.spark, dump_path):
            raise FileNotFoundError(f"there is no dump at {dump_path}")
        self._commit(Revision(), dump=filesystem.qualify_path(self.spark, dump_path))
        return self

    def create_if_missing(self) -> KeyedTable:
        """Create an empty table if none exists."""
        return self if self.exists() else self.create()

    def has_batch(self, batch: BatchId) -> bool:
        """Return whether this micro-batch has been upserted."""
        return self.revision().streams.get(batch.stream, -1) >= batch.number

    def upsert(self, rows: DataFrame, batch: BatchId | None = None) -> DataFrame:
        """Atomically upsert ``rows`` and return the rows written.

        ``rows`` may contain duplicate keys only if the table defines ``precedence`` columns.
        """
        if self.precedence:
            rows = self._winners(self._complete(rows, self._change_schema))
        return self.upsert_unique(rows, batch=batch)

    def upsert_unique(
        self,
        rows: DataFrame,
        revision: Revision | None = None,
        batch: BatchId | None = None,
    ) -> DataFrame:
        """Upsert rows known to have unique keys, skipping the shuffle in :meth:`upsert`.

        See :meth:`replace` for ``revision``.
        """
        parent = revision or self.revision()
        if len(parent.changes) >= self.max_batches:
            parent = self._merge_batches(parent)
        changes_df = rows.withColumn(
            _REVISION_COLUMN, lit(parent.number + 1).cast(LONG)
        )
        batch_name = self._write(self._complete(changes_df, self._change_schema))
        streams = (
            {**parent.streams, batch.stream: batch.number} if batch else parent.streams
        )
        self._commit(parent, changes=[*parent.changes, batch_name], streams=streams)
        return self._scan([batch_name], self.schema)

    def read(
        self,
        revision: Revision | None = None,
        narrow: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Read the table as of ``revision`` (default: current), isolated from later writes.

        ``narrow`` filters the stored rows before the merge. If it keeps a row, it must also keep
        every row that supersedes it.
        """
        revision = revision or self.revision()
        base_path = self._base_folder(revision)
        snapshot_df = narrow(
            read_folders(self.spark, [base_path] if base_path else [], self.schema)
        )
        if not revision.changes:
            return snapshot_df

        changes_df = narrow(self._scan(revision.changes, self._change_schema))
        changed_keys_df = changes_df.select(*self.key)
        join_keys = list(self.key)
        if self.precedence and revision.snapshot:
            with_precedence_df = snapshot_df.filter(col(self.precedence[0]).isNotNull())
            matched_df = with_precedence_df.join(changed_keys_df, join_keys, "semi")
            changes_df = self._winners(
                changes_df.unionByName(matched_df, allowMissingColumns=True)
            )
        elif len(revision.changes) > 1:
            changes_df = self._winners(changes_df)
        active_df = enforce_schema(
            changes_df.filter(~null_as_false(col(DELETED_COLUMN))), self.schema
        )
        # When few keys have changed, Spark broadcasts them and avoids shuffling the snapshot.
        return (
            active_df.unionByName(snapshot_df.join(changed_keys_df, join_keys, "anti"))
            if base_path
            else active_df
        )

    def replace(self, rows: DataFrame, revision: Revision | None = None) -> Revision:
        """Overwrite the table with ``rows``, sorted by key so that range scans can skip files.

        Pass the ``revision`` the rows were derived from. If the table has changed since then, the
        write fails instead of overwriting the concurrent update.
        """
        parent = revision or self.revision()
        snapshot_name = self._write(
            self._complete(rows, self.schema).orderBy(*self.key)
        )
        return self._commit(parent, dump=None, snapshot=snapshot_name, changes=())

    def compact(self) -> Revision:
        """Merge all change batches into a new snapshot."""
        revision = self.revision()
        return self.replace(self.read(revision), revision)

    def superseded_paths(self) -> list[str]:
        """List paths the current revision does not reference, for cleanup by a retention policy.

        In-flight reads or writes may still be using them.
        """
        revision = self.revision()
        referenced = {revision.snapshot, *revision.changes}
        data_dirs = filesystem.matching(self.spark, self._folder("*"))
        unreferenced = [
            path for path in data_dirs if posixpath.basename(path) not in referenced
        ]
        return unreferenced + filesystem.matching(self.spark, self._revision_files)[:-1]

    def _merge_batches(self, revision: Revision) -> Revision:
        """Compact the newest batches, skipping older data larger than all later batches combined.

        This limits write amplification: a row is rewritten only when the data around it doubles.
        """
        base_path = self._base_folder(revision)
        batch_dirs = map(self._folder, revision.changes)
        sizes = [filesystem.size_in_bytes(self.spark, path) for path in batch_dirs]
        if base_path is None or filesystem.size_in_bytes(self.spark, base_path) <= sum(
            sizes
        ):
            return self.replace(self.read(revision), revision)
        merge_start = 0
        while merge_start < len(sizes) - 2 and sizes[merge_start] > sum(
            sizes[merge_start + 1 :]
        ):
            merge_start += 1
        merged_df = self._winners(
            self._scan(revision.changes[merge_start:], self._change_schema)
        )
        return self._commit(
            revision, changes=[*revision.changes[:merge_start], self._write(merged_df)]
        )

    def _winners(self, rows: DataFrame) -> DataFrame:
        """Deduplicate by key. Spark shuffles one row per key per task, so hot keys are safe."""
        sort_order = [desc(name) for name in (*self.precedence, _REVISION_COLUMN)]
        row_number = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(*sort_order)
        )
        return rows.withColumn("_place", row_number).filter("_place = 1").drop("_place")

    def _complete(self, rows: DataFrame, schema: StructType) -> DataFrame:
        """Fill missing non-key columns with nulls, then enforce ``schema``."""
        skip_cols = {*rows.columns, *self.key}
        missing_fields = [column for column in schema if column.name not in skip_cols]
        null_cols = {
            column.name: lit(None).cast(column.dataType) for column in missing_fields
        }
        return enforce_schema(rows.withColumns(null_cols), schema)

    def _commit(self, parent: Revision, **updates: object) -> Revision:
        revision = dataclasses.replace(parent, number=parent.number + 1, **updates)
        path = self._revision_file(revision.number)
        try:
            filesystem.create_text_file(
                self.spark, path, json.dumps(dataclasses.asdict(revision))
            )
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"another writer has changed {self.path}"
            ) from exc
        filesystem.overwrite_text(
            self.spark, f"{self.path}/latest", str(revision.number)
        )
        return revision

    def _newest_file(self) -> str | None:
        """Find the latest revision file by probing from the hint, falling back to a listing."""
        try:
            number = int(filesystem.read_text(self.spark, f"{self.path}/latest"))
        except (Py4JJavaError, ValueError):
            number = 0
        if not filesystem.exists(self.spark, self._revision_file(number)):
            return filesystem.last_matching(self.spark, self._revision_files)
        while filesystem.exists(self.spark, self._revision_file(number + 1)):
            number += 1
        return self._revision_file(number)

    def _revision_file(self, number: int) -> str:
        return f"{self.path}/revisions/{number:012d}.json"

    def _require_absent(self) -> None:
        if self.exists():
            raise FileExistsError(f"there already is a table at {self.path}")

    def _write(self, rows: DataFrame) -> str:
        name = filesystem.generate_unique_name()
        rows.write.parquet(self._folder(name))
        return name

    def _scan(self, names: Sequence[str], schema: StructType) -> DataFrame:
        return read_folders(self.spark, [self._folder(name) for name in names], schema)

    def _folder(self, name: str) -> str:
        return f"{self.path}/data/{name}"

    def _base_folder(self, revision: Revision) -> str | None:
        return self._folder(revision.snapshot) if revision.snapshot else revision.dump

    @property
    def _revision_files(self) -> str:
        return f"{self.path}/revisions/*.json"

    @property
    def _change_schema(self) -> StructType:
        return build_schema(
            self.schema, **{_REVISION_COLUMN: LONG, DELETED_COLUMN: BOOLEAN}
        )
