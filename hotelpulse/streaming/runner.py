"""Starting streaming queries and running them until their input is drained."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


@contextmanager
def state_partitions(spark: SparkSession, n: int | None):
    """Use ``n`` shuffle partitions for queries started inside the block.

    A streaming query fixes its state partition count at its first start (it is
    stored in the checkpoint), so this only matters for new checkpoints.
    """
    if not n:
        yield
        return
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def start_foreach(result: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "complete", query_name: str | None = None,
                  available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Start ``result`` with a ``foreachBatch`` sink and a checkpoint."""
    writer = result.writeStream.outputMode(output_mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_available(result: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "complete", timeout_seconds: float | None = None) -> StreamingQuery:
    """Process every file available now, in as many micro-batches as the source allows, then stop.

    There is no time limit unless ``timeout_seconds`` sets one.
    """
    query = start_foreach(result, sink, checkpoint, output_mode, available_now=True)
    finished = query.awaitTermination(timeout_seconds) if timeout_seconds else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError(f"streaming query did not drain its input within {timeout_seconds} s")
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query


def rows_read(query: StreamingQuery) -> int:
    """Input rows over the progress reports the query still holds."""
    return sum(int(p.get("numInputRows", 0)) for p in query.recentProgress)
