"""Export of tables to an external document store, whole or by changes.

The store is reached through an object that the caller supplies, a
:class:`DocumentStore`. Tasks hand it batches of documents that readers don't
see yet. Only after every task has succeeded does Spark commit the write, and
the store publishes exactly the batches of the successful attempts. So a task
that was retried leaves no document twice, and a failed export leaves the
store as it was.

A document is a row as nested dictionaries and lists, with its key as ``_id``:
the value of a single key column, or a dictionary of several.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import Protocol

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from basketflow.sources.tables import TableStore

DOCUMENT_KEYS = {
    "user_profiles": ("user_id",),
    "item_pairs": ("item_1", "item_2"),
    "product_catalog": ("item_id",),
}
DELETED = "_deleted"  # true in a document that only tells which one to remove
BATCH_SIZE = 1000


class DocumentStore(Protocol):
    """What an export needs of a document store. The object travels to the tasks, so it must be picklable."""

    def stage(self, table: str, batch: str, documents: list[dict]) -> None:
        """Take in a batch, in a task, without showing it to readers. No name of a batch comes twice."""

    def publish(self, table: str, batches: list[str], replace: bool) -> None:
        """Apply staged batches at once: each document replaces the one with its ``_id`` or removes it (``_deleted``).

        With ``replace``, the table then holds nothing else.
        """

    def discard(self, table: str, batches: list[str]) -> None:
        """Forget staged batches of a failed export."""


@dataclass
class StagedBatches(WriterCommitMessage):
    names: list[str]


class _DocumentWriter(DataSourceArrowWriter):
    def __init__(self, options: dict[str, str], replace: bool):
        self.table, self.keys, self.replace = options["table"], options["keys"].split(","), replace
        self.batch_size, self.store = int(options["batchsize"]), options["store"]

    def _open(self) -> DocumentStore:
        return cloudpickle.loads(base64.b64decode(self.store))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> StagedBatches:
        store, attempt, names = self._open(), uuid.uuid4().hex, []
        for rows in iterator:
            for first in range(0, rows.num_rows, self.batch_size):
                documents = rows.slice(first, self.batch_size).to_pylist()
                for d in documents:
                    d["_id"] = d[self.keys[0]] if len(self.keys) == 1 else {k: d[k] for k in self.keys}
                names.append(f"{attempt}-{len(names):06d}")
                store.stage(self.table, names[-1], documents)
        return StagedBatches(names)

    def commit(self, messages: list[StagedBatches | None]) -> None:
        self._open().publish(self.table, [n for m in messages if m for n in m.names], self.replace)

    def abort(self, messages: list[StagedBatches | None]) -> None:
        self._open().discard(self.table, [n for m in messages if m for n in m.names])


class DocumentSink(DataSource):
    """Spark data source that writes rows to a :class:`DocumentStore`; mode "overwrite" replaces the table, "append" updates it."""

    @classmethod
    def name(cls) -> str:
        return "basketflow_documents"

    def writer(self, schema, overwrite: bool) -> _DocumentWriter:
        return _DocumentWriter(dict(self.options), overwrite)


def send(df: DataFrame, table: str, keys: tuple[str, ...], store: DocumentStore, replace: bool, batch_size: int = BATCH_SIZE) -> int:
    """Write every row of ``df`` as a document and return how many were written."""
    df.sparkSession.dataSource.register(DocumentSink)
    written = Observation()
    rows = df.observe(written, F.count(F.lit(1)).alias("rows"))
    options = {"table": table, "keys": ",".join(keys), "batchSize": batch_size, "store": base64.b64encode(cloudpickle.dumps(store)).decode()}
    rows.write.format(DocumentSink.name()).mode("overwrite" if replace else "append").options(**options).save()
    return written.get["rows"]


def export_tables(tables: dict[str, DataFrame], store: DocumentStore, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Replace each table in the store by all rows given for it; returns table and rows_written."""
    sent = [(name, send(df, name, DOCUMENT_KEYS[name], store, True, batch_size)) for name, df in tables.items()]
    return next(iter(tables.values())).sparkSession.createDataFrame(sent, "table string, rows_written bigint")


CHANGE_COLUMNS = (
    ("top_categories", "array<struct<category:string,score:bigint>>"),
    ("pair_count", "bigint"),
    ("category", "string"),
    ("brand", "string"),
)


def table_changes(table: str, old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per document that the new table has and the old one hasn't, or has otherwise, or no longer has."""
    keys = DOCUMENT_KEYS[table]
    values = [c for c in new.columns if c not in keys]
    before = old.select(*keys, F.struct(*values).alias("_old"))
    after = new.select(*keys, F.struct(*values).alias("_new"))
    both = before.join(after, list(keys), "full").where(~F.col("_old").eqNullSafe(F.col("_new")))
    action = F.when(F.col("_old").isNull(), "insert").when(F.col("_new").isNull(), "delete").otherwise("update")

    def value(name: str, kind: str) -> Column:
        return (F.col("_new")[name] if name in values else F.lit(None)).cast(kind).alias(name)

    return both.select(
        F.lit(table).alias("table"),
        F.col(keys[0]).alias("id_1"),
        (F.col(keys[1]) if len(keys) > 1 else F.lit(None).cast("string")).alias("id_2"),
        action.alias("action"),
        *[value(*column) for column in CHANGE_COLUMNS],
    )


def sync_documents(
    tables: TableStore, old: dict[str, DataFrame], new: dict[str, DataFrame], store: DocumentStore, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Send only the documents that differ between two states of the tables; returns these changes.

    The changes are stored first, so what is returned is what was sent. Sending
    them again changes nothing: documents are replaced or removed by ``_id``.
    """
    changes = reduce(DataFrame.unionByName, [table_changes(name, old[name], new[name]) for name in new])
    tables.write(changes, "document_changes", partition_by=["table"])
    stored = tables.read("document_changes", changes.schema).select(*changes.columns)
    for name, df in new.items():
        keys = DOCUMENT_KEYS[name]
        ids = [F.col(f"id_{n}").alias(key) for n, key in enumerate(keys, 1)]
        values = [c for c in df.columns if c not in keys]
        documents = stored.where(F.col("table") == name).select(*ids, *values, (F.col("action") == "delete").alias(DELETED))
        send(documents, name, keys, store, False, batch_size)
    return stored
