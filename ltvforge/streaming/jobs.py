"""Stateless streaming jobs with exactly-once file sinks.

Each job reads a streaming DataFrame, applies the same row-wise transform
as its batch counterpart and appends to a Parquet sink.  The sink's commit
log and the query checkpoint make a restart resume where it stopped,
without losing or repeating a row.  ``availableNow`` processes what has
arrived, in as many micro-batches as the source allows, then stops.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from ltvforge.operators.events import EventSpec, flatten_events
from ltvforge.session import table_path, workspace


def stream_checkpoint(spark: SparkSession, name: str) -> str:
    """Checkpoint folder of a named stream, inside the shared workspace."""
    return f"{workspace(spark)}/_streams/{name}"


def _append(stream: DataFrame, name: str, checkpoint: str | None, available_now: bool) -> DataFrame:
    spark = stream.sparkSession
    path = table_path(spark, name)
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint or stream_checkpoint(spark, name))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
        return spark.read.parquet(path)
    return query


def flatten_event_stream(
    events: DataFrame,
    sink: str = "flat_events_stream",
    spec: EventSpec = EventSpec(),
    checkpoint: str | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Flatten arriving nested events row by row and append them to ``sink``.

    Late rows need no watermark: nothing is aggregated across rows.
    """
    return _append(flatten_events(events, spec), sink, checkpoint, available_now)


def score_stream(
    rows: DataFrame,
    bundle: PipelineModel,
    sink: str = "stream_predictions",
    checkpoint: str | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Score arriving feature rows with a bundle and append clamped predictions to ``sink``."""
    from ltvforge.plans.modelling import score_batch

    return _append(score_batch(bundle, rows), sink, checkpoint, available_now)
