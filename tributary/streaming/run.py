"""Running and tracking streaming queries.

Every query gets its own checkpoint folder, which records the input already
processed and any aggregation state, so a restart resumes where it stopped and
adds nothing twice.  Checkpoints live beside the output folder, never inside it.

``StreamRunner`` starts queries with the ``availableNow`` trigger: each run
processes the backlog present at start in one or more micro-batches (honouring
``maxFilesPerTrigger``), runs the final batch that advances the watermark, and
stops.  The runner lists and stops only the queries it started, since the
session may run other streams too.

A stateful query keeps its state in as many partitions as
``spark.sql.shuffle.partitions`` says when it first starts; the number is then
fixed in its checkpoint.  Each partition costs a state-store commit per
micro-batch, so an aggregation over few keys (labels, country codes) should use
few partitions whatever the input volume: partial aggregation before the shuffle
already reduces every batch to at most one row per key and task.  Pass
``state_partitions`` for such queries.  Otherwise the query gets the session's shuffle
partitions, which should follow the volume of the state.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tributary.session import session_settings, unique_name
from tributary.sources.tables import create_table, quote_name

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
# Number of batches whose metrics a query keeps.
PROGRESS_KEPT = "spark.sql.streaming.numRecentProgressUpdates"
# The state store that supports timers.
TIMER_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# State partitions for aggregations whose number of keys stays small as data grows.
FEW_KEYS_STATE_PARTITIONS = 4


class StreamRunner:
    """Start streaming queries, wait for them, and stop whatever is still running on exit."""

    def __init__(self, spark: SparkSession, timeout_seconds: float | None = None):
        self.spark = spark
        self.timeout_seconds = timeout_seconds
        self.started: list[StreamingQuery] = []

    def __enter__(self) -> "StreamRunner":
        return self

    def __exit__(self, *exc) -> None:
        self.stop_all()

    def active(self) -> list[StreamingQuery]:
        """Queries started by this runner that are still running."""
        ids = {q.id for q in self.spark.streams.active}
        return [q for q in self.started if q.id in ids]

    def stop_all(self) -> None:
        for q in self.active():
            q.stop()

    def _settings(self, partitions: int | None = None, state_store: str | None = None) -> AbstractContextManager[None]:
        """Settings that a query takes into its checkpoint, or keeps, when it starts."""
        return session_settings(self.spark, {SHUFFLE_PARTITIONS: partitions and str(partitions), STATE_STORE: state_store, PROGRESS_KEPT: "100000"})

    def _finish(self, query: StreamingQuery) -> StreamingQuery:
        self.started.append(query)
        finished = query.awaitTermination(self.timeout_seconds)
        if finished is False:
            query.stop()
            raise TimeoutError(f"stream {query.name} did not drain within {self.timeout_seconds}s")
        error = query.exception()
        if error is not None:
            raise RuntimeError(f"stream {query.name} failed: {error}")
        return query

    def drain_to_path(
        self,
        stream: DataFrame,
        path: str,
        checkpoint: str,
        fmt: str = "parquet",
        output_mode: str = "append",
        name: str = "stream",
        state_partitions: int | None = None,
        state_store: str | None = None,
    ) -> StreamingQuery:
        """Append the stream's rows to a folder until the current backlog is processed.

        Queries with timers or state of their own need ``state_store=TIMER_STORE``.
        """
        writer = self._writer(stream, checkpoint, output_mode, name).format(fmt)
        with self._settings(state_partitions, state_store):
            query = writer.start(path)
        return self._finish(query)

    def drain_to_table(
        self, stream: DataFrame, table: str, checkpoint: str, name: str = "stream"
    ) -> StreamingQuery:
        """Append the stream's rows to a named table (created if missing) until the backlog is processed."""
        writer = self._writer(stream, checkpoint, "append", name)
        with self._settings():
            query = writer.toTable(table)
        return self._finish(query)

    def drain_each_batch(
        self,
        stream: DataFrame,
        batch_fn: Callable[[DataFrame, int], None],
        checkpoint: str,
        output_mode: str = "complete",
        name: str = "stream",
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Hand every micro-batch to ``batch_fn`` until the current backlog is processed."""
        writer = self._writer(stream, checkpoint, output_mode, name).foreachBatch(batch_fn)
        with self._settings(state_partitions):
            query = writer.start()
        return self._finish(query)

    def drain_to_snapshot(
        self,
        aggregate: DataFrame,
        table: str,
        root: str,
        checkpoint: str,
        order: list[Column] | None = None,
        name: str = "snapshot",
        state_partitions: int | None = None,
    ) -> DataFrame:
        """Keep the complete result of a streaming aggregate as ``table``, replaced on each trigger.

        Micro-batches run in the stream's own session, so the caller's session refreshes
        the table afterwards instead of serving a cached, older snapshot.  Before there is any
        input the table is empty.
        """
        writer = snapshot_writer(table, root, order)
        self.drain_each_batch(aggregate, writer, checkpoint, "complete", name, state_partitions)
        if not self.spark.catalog.tableExists(table):  # no input yet, so no batch
            create_table(self.spark, table, aggregate.schema, f"{root.rstrip('/')}/empty")
        self.spark.catalog.refreshTable(table)
        return self.spark.table(table)

    @staticmethod
    def _writer(stream: DataFrame, checkpoint: str, output_mode: str, name: str) -> DataStreamWriter:
        return (
            stream.writeStream.queryName(unique_name(name))
            .option("checkpointLocation", checkpoint)
            .outputMode(output_mode)
            .trigger(availableNow=True)
        )


def _delete_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder through the Hadoop file system the path belongs to."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)


def snapshot_writer(
    table: str, root: str, order: list[Column] | None = None, keep: int = 2
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that replaces ``table`` with each batch's complete result.

    Batch ``n`` is written to its own folder ``<root>/snapshot-<n>`` and the table is then
    pointed at it, so readers always see a whole snapshot and a retried batch simply
    rewrites the same folder.  Of the snapshots written by this writer, the newest
    ``keep`` are kept and older ones are deleted once the table has moved on, so a
    long-running stream does not pile up one folder per trigger.  Folders written by
    earlier runs are left untouched.
    """
    written: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        path = f"{root.rstrip('/')}/snapshot-{batch_id:09d}"
        out = batch.orderBy(*order) if order else batch
        out.write.mode("overwrite").parquet(path)
        if spark.catalog.tableExists(table):
            spark.sql(f"ALTER TABLE {quote_name(table)} SET LOCATION '{path}'")
            spark.catalog.refreshTable(table)
        else:
            spark.sql(f"CREATE TABLE {quote_name(table)} USING parquet LOCATION '{path}'")
        if path not in written:
            written.append(path)
        while len(written) > max(keep, 1):
            _delete_folder(spark, written.pop(0))

    return write
