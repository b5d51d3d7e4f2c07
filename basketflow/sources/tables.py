"""Stored tables with atomic replacement and append-once batches.

A stored table is a folder of immutable versions. Every write goes to a new
version folder (``v=<id>-<nonce>``) and becomes visible only when Spark's
output committer has written ``_SUCCESS`` into it, so a reader sees either
the previous complete version or the new one, never a mix, an empty folder
or a half-written job. A superseded version stays for a grace period, so open
readers keep working; after that the process that wrote it removes it. Versions
that a record names, such as the outputs of a finished run, and versions of
other processes are never removed.

Writes that carry an explicit version id are idempotent: if that id is
already committed the write is skipped. Streaming micro-batches and ingest
runs use this to make retries and restarts exactly-once.
"""

from __future__ import annotations

import hashlib
import json
import re
import tempfile
import time
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_VERSION = re.compile(r"^v=(\d{20})-([0-9a-f]{8})$")
_RECORD = re.compile(r"^r=\d{20}-[0-9a-f]{8}\.json$")

KEEP_SECONDS = "basketflow.keep.superseded.seconds"  # session setting: how long replaced versions stay, a day unless set

# How many partition folders a task writes at once before it sorts its rows by folder.
OPEN_WRITERS = ("spark.sql.maxConcurrentOutputFileWriters", "4")

_own_versions: set[str] = set()  # folders written by this process, the only ones it may remove


class MissingTable(FileNotFoundError):
    """A stored table has no committed version."""


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder: the session's ``spark.checkpoint.dir``.

    Also makes it the SparkContext's checkpoint folder when the context has
    none, so that ``DataFrame.checkpoint()`` works in the same place. A session
    on one machine may leave the setting out and gets a new temporary folder.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not d and re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="basketflow-"))
        d = sc.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; stored tables need a shared folder")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(d)
    return d.rstrip("/")


def workspace(spark: SparkSession, data_dir: str) -> str:
    """Root of the stored outputs derived from the input tables in ``data_dir``."""
    tag = re.sub(r"[^A-Za-z0-9_.-]", "_", data_dir.rstrip("/").split("/")[-1]) or "data"
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
    return f"{shared_dir(spark)}/basketflow/{tag}-{digest}"


class TableStore:
    """Versioned tables under one root folder (any Hadoop file system)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # -- listing ---------------------------------------------------------
    def _children(self, path: str) -> list[str]:
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(p) if s.isDirectory()]

    def _committed(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(f"{path}/_SUCCESS")))

    def versions(self, name: str) -> list[tuple[int, str]]:
        """Committed versions of a table as (id, folder), oldest first."""
        out = []
        for child in self._children(f"{self.root}/{name}"):
            m = _VERSION.match(child)
            if m and self._committed(f"{self.root}/{name}/{child}"):
                out.append((int(m.group(1)), f"{self.root}/{name}/{child}"))
        return sorted(out)

    def exists(self, name: str) -> bool:
        return bool(self.versions(name))

    def current_path(self, name: str) -> str:
        v = self.versions(name)
        if not v:
            raise MissingTable(f"stored table '{name}' has no committed version under {self.root}")
        return v[-1][1]

    def has_version(self, name: str, version: int) -> bool:
        return any(v == version for v, _ in self.versions(name))

    # -- writing ---------------------------------------------------------
    def _next_id(self, name: str) -> int:
        now = int(time.time() * 1000)
        existing = self.versions(name)
        return max(now, existing[-1][0] + 1) if existing else now

    def write(
        self,
        df: DataFrame,
        name: str,
        fmt: str = "parquet",
        version: int | None = None,
        partition_by: Sequence[str] = (),
        sort_within: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ) -> str:
        """Write ``df`` as a new version of ``name`` and return its folder.

        With an explicit ``version`` the write is skipped when that version is
        already committed, which makes retried writes idempotent.
        """
        if version is not None:
            for v, path in self.versions(name):
                if v == version:
                    return path
        vid = self._next_id(name) if version is None else version
        path = f"{self.root}/{name}/v={vid:020d}-{uuid.uuid4().hex[:8]}"
        if sort_within:
            df = df.sortWithinPartitions(*sort_within)
        writer = df.write.mode("errorifexists").options(**(options or {}))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        before = self.spark.conf.get(OPEN_WRITERS[0], None)
        self.spark.conf.set(*OPEN_WRITERS)
        try:
            writer.format(fmt).save(path)
        finally:
            if before is None:
                self.spark.conf.unset(OPEN_WRITERS[0])
            else:
                self.spark.conf.set(OPEN_WRITERS[0], before)
        _own_versions.add(path)
        self.drop_superseded(name)
        return path

    def drop_superseded(self, name: str, keep_seconds: float | None = None) -> list[str]:
        """Remove versions of ``name`` that this process wrote and that were replaced over ``keep_seconds`` ago."""
        if keep_seconds is None:
            keep_seconds = float(self.spark.conf.get(KEEP_SECONDS, "86400"))
        versions = [path for _, path in self.versions(name)]
        old = [
            path for path, newer in zip(versions, versions[1:], strict=False)
            if path in _own_versions and time.time() - self._finished_at(newer) >= keep_seconds
        ]
        named = self.recorded_paths() if old else set()
        dropped = [path for path in old if path not in named]
        for path in dropped:
            self._fs.delete(self._Path(path), True)
            _own_versions.discard(path)
        return dropped

    def _finished_at(self, version: str) -> float:
        return self._fs.getFileStatus(self._Path(f"{version}/_SUCCESS")).getModificationTime() / 1000

    # -- records -----------------------------------------------------------
    def record(self, name: str, facts: dict) -> None:
        """Remember ``facts`` (JSON) as the latest record ``name``.

        Table versions under ``facts["tables"]`` are kept as long as the record is the latest of its name.
        """
        file = f"r={int(time.time() * 1000):020d}-{uuid.uuid4().hex[:8]}.json"
        half = self._Path(f"{self.root}/_records/{name}/.{file}")
        out = self._fs.create(half)
        try:
            out.write(bytearray(json.dumps(facts).encode()))
        finally:
            out.close()
        self._fs.rename(half, self._Path(f"{self.root}/_records/{name}/{file}"))

    def last_record(self, name: str) -> dict | None:
        folder = self._Path(f"{self.root}/_records/{name}")
        files = self._fs.listStatus(folder) if self._fs.exists(folder) else []
        found = sorted(s.getPath().getName() for s in files if _RECORD.match(s.getPath().getName()))
        if not found:
            return None
        jvm = self.spark.sparkContext._jvm
        stream = self._fs.open(self._Path(f"{self.root}/_records/{name}/{found[-1]}"))
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        try:
            return json.loads(reader.readLine())
        finally:
            reader.close()

    def recorded_paths(self) -> set[str]:
        """Folders of all table versions that the latest records name."""
        records = [self.last_record(name) for name in self._children(f"{self.root}/_records")]
        return {path for facts in records if facts for path in facts.get("tables", {}).values()}

    def complete(self, record: dict) -> bool:
        """Whether all table versions that a record names are still there."""
        return all(self._committed(path) for path in record["tables"].values())

    def read_recorded(
        self, record: dict, name: str, schema: T.StructType | None = None, fmt: str = "parquet"
    ) -> DataFrame:
        """The version of table ``name`` that a record names."""
        path = record["tables"].get(name)
        if path is None or not self._committed(path):
            raise MissingTable(f"stored table '{name}' of a finished run is missing: {path or 'never recorded'}")
        return self._load(path, schema, fmt)

    def _load(self, path: str, schema: T.StructType | None, fmt: str) -> DataFrame:
        reader = self.spark.read.format(fmt)
        return (reader if schema is None else reader.schema(schema)).load(path)

    def read(self, name: str, schema: T.StructType | None = None, fmt: str = "parquet") -> DataFrame:
        """The current version of ``name``; a declared schema keeps types on re-read."""
        return self._load(self.current_path(name), schema, fmt)

    def read_version(self, name: str, version: int, schema: T.StructType | None = None, fmt: str = "parquet") -> DataFrame:
        for v, path in self.versions(name):
            if v == version:
                return self._load(path, schema, fmt)
        raise MissingTable(f"stored table '{name}' has no committed version {version}")

    # -- append-once batches -------------------------------------------
    def append_batch(self, df: DataFrame, name: str, batch: str) -> str:
        """Append ``df`` to ``name`` as batch ``batch`` unless that batch is committed.

        Each batch is its own committed folder ``b=<batch>-<nonce>``; readers
        union the committed batches, so a batch is visible whole or not at all.
        """
        safe = re.sub(r"[^A-Za-z0-9_.-]", "_", batch)
        for child in self._children(f"{self.root}/{name}"):
            if child.startswith(f"b={safe}-") and self._committed(f"{self.root}/{name}/{child}"):
                return f"{self.root}/{name}/{child}"
        path = f"{self.root}/{name}/b={safe}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def batches(self, name: str) -> list[str]:
        out = []
        for child in self._children(f"{self.root}/{name}"):
            if child.startswith("b=") and self._committed(f"{self.root}/{name}/{child}"):
                out.append(f"{self.root}/{name}/{child}")
        return sorted(out)

    def batch_paths(self, name: str) -> dict[str, str]:
        """Folder of each committed batch by the batch's name."""
        return {path.rsplit("/b=", 1)[1].rsplit("-", 1)[0]: path for path in self.batches(name)}

    def read_batches(self, name: str, schema: T.StructType, before: str | None = None) -> DataFrame:
        """Union of the committed batches (only those whose name sorts below ``before``)."""
        paths = self.batches(name)
        if before is not None:
            paths = [p for p in paths if p.rsplit("/", 1)[-1][2:].rsplit("-", 1)[0] < before]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)
