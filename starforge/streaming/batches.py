"""Micro-batches folded into keyed tables, each exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starforge.operators.keyed_tables import Change, KeyedStore
from starforge.sources.catalog import checkpoint_root


def fold_batch(store: KeyedStore, fold: Callable[[Change, DataFrame], None], batch: DataFrame, batch_id: int) -> None:
    """Let ``fold`` change the tables by one batch and commit, unless this batch is committed already."""
    # A query keeps its id as long as it keeps its checkpoint, and batch numbers count within that.
    stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    change = store.change(batch.sparkSession)
    if change.has_batch(stream, batch_id):
        return
    rows = batch.persist()
    try:
        fold(change, rows)
        change.commit(stream=stream, batch=batch_id)
    finally:
        rows.unpersist()


def start_folding(rows: DataFrame, store: KeyedStore, fold: Callable[[Change, DataFrame], None],
                  checkpoint_location: str, available_now: bool, output_mode: str = "append") -> StreamingQuery:
    """Start a query that folds ``rows``: all that has landed and then stop, or once a minute for good."""
    checkpoint_root(store.spark)
    writer = (rows.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint_location)
              .foreachBatch(lambda batch, batch_id: fold_batch(store, fold, batch, batch_id)))
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return writer.trigger(**trigger).start()
