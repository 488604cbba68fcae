"""A Parquet table whose every change is one atomic commit.

Layout under ``root``:

* ``data/<write id>/`` Parquet written once by one job, optionally
  partitioned by a column; never modified afterwards.
* ``_log/version=<n>/`` one small JSON dataset per commit, listing the live
  (write id, partition) parts of version n, the table schema and a label the
  writer chose (a build name, a batch mark, a slice number).

A reader takes the highest committed version. A commit becomes visible only
when Spark's output committer publishes its log folder, so a job stopped
half-way leaves an uncommitted data folder that no version names, never a
partial table. Replacing partitions writes the new parts and commits a
version that names them instead of the old ones; nothing is deleted.
Production deployments with a table format (Delta Lake, Iceberg) get the
same guarantees from it; this keeps the jobs runnable with plain Parquet.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PART_COLUMN = "part_key"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
LOG_SCHEMA = "write_id string, part string, schema string, label string"


@dataclass(frozen=True)
class Snapshot:
    version: int
    parts: tuple[tuple[str, str | None], ...]
    schema: StructType
    label: str | None


class SnapshotTable:
    """Versioned Parquet table at ``root``; a ``partitioned`` table stores rows in parts by a key value."""

    def __init__(self, spark: SparkSession, root: str, partitioned: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partitioned = partitioned

    # --- reading ------------------------------------------------------------

    def snapshot(self, version: int | None = None) -> Snapshot | None:
        """The latest committed version, or the given one; None for a table never committed.

        The newest version is known from the names of the log's folders; no other version is read.
        """
        if version is None:
            try:
                names = self.spark.read.schema("write_id string").json(f"{self.root}/_log").inputFiles()
            except AnalysisException:
                return None
            version = max((int(m[1]) for m in (re.search(r"/version=(\d+)/[^/]*$", n) for n in names) if m), default=None)
            if version is None:
                return None
        # One row per live part; what older versions held stays where it is.
        rows = self.spark.read.schema(LOG_SCHEMA).json(f"{self.root}/_log/version={version}").collect()
        parts = tuple(sorted({(r.write_id, r.part) for r in rows if r.write_id is not None}, key=str))
        return Snapshot(version, parts, StructType.fromJson(json.loads(rows[0].schema)), rows[0].label)

    def read(self, snap: Snapshot | None = None, parts: Iterable[str | None] | None = None) -> DataFrame:
        """Rows of a version (the latest by default), with the table's own columns only.

        One scan opens the folders of the live parts, however many writes they
        come from; with ``parts`` only the folders of those parts.
        """
        snap = snap or self.snapshot()
        if snap is None:
            raise FileNotFoundError(f"no committed version at {self.root}")
        wanted = None if parts is None else set(parts)
        folders = [self._folder(w, p) for w, p in snap.parts if wanted is None or p in wanted]
        if not folders:
            return self.spark.createDataFrame([], snap.schema)
        return self.spark.read.schema(snap.schema).parquet(*folders)

    def _folder(self, write_id: str, part: str | None) -> str:
        path = f"{self.root}/data/{write_id}"
        if not self.partitioned:
            return path
        # Spark writes these characters of a partition value as % and their code.
        name = NULL_PARTITION if part is None else re.sub(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", part)
        return f"{path}/{PART_COLUMN}={name}"

    # --- writing ------------------------------------------------------------

    def _write(self, df: DataFrame, part_value: F.Column | None) -> tuple[str, list[str | None]]:
        write_id = uuid.uuid4().hex
        path = f"{self.root}/data/{write_id}"
        if self.partitioned:
            # Rows of a part are brought together, a large part in several tasks, so parts have few files.
            keyed = df.withColumn(PART_COLUMN, part_value.cast("string")).hint("rebalance", PART_COLUMN)
            keyed.write.mode("errorifexists").partitionBy(PART_COLUMN).parquet(path)
            return write_id, _written_parts(self.spark, path)
        df.write.mode("errorifexists").parquet(path)
        return write_id, [None]

    def _commit(self, parts: list[tuple[str, str | None]], schema: StructType, label: str | None) -> int:
        current = self.snapshot()
        version = 0 if current is None else current.version + 1
        entries = parts or [(None, None)]
        rows = [{"write_id": w, "part": p, "schema": schema.json(), "label": label} for w, p in entries]
        self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode(
            "errorifexists"
        ).json(f"{self.root}/_log/version={version}")
        return version

    def overwrite(self, df: DataFrame, part_value: F.Column | None = None, label: str | None = None) -> int:
        """Replace the whole table by ``df`` in one commit."""
        write_id, parts = self._write(df, part_value)
        return self._commit([(write_id, p) for p in parts], df.schema, label)

    def append(self, df: DataFrame, label: str | None = None, part_value: F.Column | None = None) -> int:
        """Add the rows of ``df`` to the table in one commit."""
        current = self.snapshot()
        write_id, parts = self._write(df, part_value)
        kept = [] if current is None else list(current.parts)
        return self._commit(kept + [(write_id, p) for p in parts], df.schema, label)

    def replace_parts(self, df: DataFrame, part_value: F.Column, parts: list[str | None], label: str | None = None) -> int:
        """Replace exactly the listed parts by the rows of ``df`` (which must lie in them); keep the others."""
        current = self.snapshot()
        write_id, written = self._write(df, part_value)
        stray = set(written) - set(parts)
        if stray:
            raise ValueError(f"rows outside the replaced parts: {sorted(map(str, stray))}")
        kept = [] if current is None else [(w, p) for w, p in current.parts if p not in set(parts)]
        return self._commit(kept + [(write_id, p) for p in written], df.schema, label)


def _written_parts(spark: SparkSession, path: str) -> list[str | None]:
    """Partition values present under ``path``, read from the file listing (no data scan)."""
    try:
        files = spark.read.parquet(path).inputFiles()
    except AnalysisException:
        return []
    values = set()
    for f in files:
        for piece in f.split("/"):
            if piece.startswith(PART_COLUMN + "="):
                raw = unquote(piece.split("=", 1)[1])
                values.add(None if raw == NULL_PARTITION else raw)
    return sorted(values, key=lambda v: (v is not None, v))
