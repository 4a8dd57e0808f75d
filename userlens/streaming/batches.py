"""Exactly-once merging of micro-batches into versioned stored tables.

Micro-batch ``n`` writes version ``n + 1`` of every stored table, computed
from each table's newest version below it.  A batch that Spark re-runs
after a restart finds its versions already committed and does nothing,
so stored state is never applied twice, and readers always see whole
versions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from userlens.operators.store import AppendLog, VersionedTable

Merge = Callable[[DataFrame, Mapping[str, DataFrame | None]], Mapping[str, DataFrame]]


def batch_merger(stores: Mapping[str, VersionedTable], merge: Merge,
                 logs: Mapping[str, AppendLog] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function applying ``merge`` to the stored tables once per batch.

    ``stores`` are replaced by a new version per batch; ``logs`` only get
    the batch's new rows appended.  ``merge`` sees every store's and log's
    content as of the previous batch and returns, per name, the new
    version of a store or the rows to append to a log.
    """
    logs = dict(logs or {})

    def apply(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        pending = {name: store for name, store in stores.items() if not store.is_committed(version)}
        pending_logs = {name: log for name, log in logs.items() if not log.is_committed(version)}
        if not pending and not pending_logs:
            return
        previous = {}
        for name, store in stores.items():
            before = store.latest_before(version)
            previous[name] = store.read(before) if before is not None else None
        for name, log in logs.items():
            previous[name] = log.read(below=version) if log.batches(below=version) else None
        results = merge(batch, previous)
        for name, log in pending_logs.items():
            log.append(results[name], version)
        for name, store in pending.items():
            store.commit(results[name], version)

    return apply


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def file_stream(reader: DataStreamReader, folder: str, glob: str, max_files: int | None) -> DataFrame:
    """The files that match ``glob`` in a folder, or the part files of folders that match it, as a stream.

    A file source takes a single file only through a pattern, so a plain
    name becomes one that matches nothing else.
    """
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    pattern = glob if any(c in glob for c in "*?[{") else f"{glob[:-1]}[{glob[-1]}]"
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")
