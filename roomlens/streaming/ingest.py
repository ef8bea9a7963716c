"""Feed ingest: raw chunks to landed chat, tracked gifts and rejects, batch or stream.

The stream reads landed chunk files in arrival order. Each micro-batch is
parsed with the same ``feed_records`` plan as the batch job, over the new
chunks plus the chunks carried from the previous batch (per room, the chunks
from its last NUL on, which is all an unfinished record can span). Only
records whose terminating NUL lies in a new chunk are emitted, so each
record lands exactly once.

Every batch writes its outputs under ``batch=<id>`` with overwrite: when a
failed batch is re-run after a restart it rewrites the same files, and the
checkpoint (offsets and commits) decides which batches are done. Tables stay
partitioned by room_id and day inside each batch folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomlens.operators.gifts import tracked_gifts
from roomlens.session import ensure_checkpoint_dir
from roomlens.sources import feed

CHUNK_SCHEMA = "chunk_id BIGINT, room_id BIGINT, recv_ts TIMESTAMP, payload BINARY"
CHAT_COLUMNS = ("room_id", "chunk_id", "rec_no", "day", "uid", "nickname", "level", "text", "badge",
                "badge_level", "color")


OPEN_REJECTS = "_open_rejects"


def landed_outputs(records: DataFrame, catalog: DataFrame) -> dict[str, DataFrame]:
    """Chat rows (with day), tracked gifts and rejects from parsed records."""
    chat = feed.extract_chat(records, with_day=True).select(*CHAT_COLUMNS)
    gift_rows = feed.extract_gifts(records, with_day=True)
    gifts = tracked_gifts(gift_rows, catalog,
                          columns=("room_id", "chunk_id", "rec_no", "day", "gift_id", "nickname", "gift_name"))
    rejects = feed.rejected_feed_records(records)
    return {"chat": chat, "gifts": gifts, "rejects": rejects}


def ingest_batch(chunks: DataFrame, catalog: DataFrame, out_root: str) -> dict[str, str]:
    """Parse all chunks at once and write the three tables (rerun replaces them)."""
    outs = landed_outputs(feed.feed_records(chunks), catalog)
    return _write(outs, out_root, batch=None)


def _write(outs: dict[str, DataFrame], out_root: str, batch: int | None) -> dict[str, str]:
    paths = {}
    for name, df in outs.items():
        path = f"{out_root.rstrip('/')}/{name}" + ("" if batch is None else f"/batch={batch:012d}")
        writer = df.write.mode("overwrite")
        if name in ("chat", "gifts"):
            # Dealt by room and day, else every task would write a file for each of them.
            parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            writer = df.repartition(parts, "room_id", "day").write.mode("overwrite").partitionBy("room_id", "day")
        writer.parquet(path)
        paths[name] = f"{out_root.rstrip('/')}/{name}"
    return paths


def start_ingest_stream(spark: SparkSession, landed_dir: str, catalog: DataFrame, out_root: str,
                        checkpoint: str, available_now: bool = True, files_per_trigger: int = 1):
    """Start the streaming ingest over chunk files landing in ``landed_dir``."""
    carry_root = f"{out_root.rstrip('/')}/_carry"
    # The catalogue is read by every micro-batch: materialise it once.
    ensure_checkpoint_dir(spark)
    catalog = catalog.checkpoint()

    def process(batch_df: DataFrame, batch_id: int) -> None:
        bspark = batch_df.sparkSession
        fresh = batch_df.select("chunk_id", "room_id", "recv_ts", "payload")
        chunks = fresh
        if batch_id > 0:
            # Every batch writes its carry, an empty one too: if it is gone, records are lost and the run must fail.
            prev = f"{carry_root}/batch={batch_id - 1:012d}"
            chunks = bspark.read.schema(CHUNK_SCHEMA).parquet(prev).unionByName(fresh)
        chunks = chunks.cache()
        # Parsed once per batch and reused by all outputs; a batch is a
        # bounded slice of the feed, so caching it is safe.
        records = feed.feed_records(chunks).cache()
        new_ids = fresh.select("chunk_id")
        done = records.filter(F.col("complete")).join(new_ids.withColumnRenamed("chunk_id", "term_chunk"),
                                                      "term_chunk", "left_semi")
        outs = landed_outputs(done, catalog)
        _write(outs, out_root, batch_id)
        # Later chunks may still complete these; the last batch's are the feed's.
        still_open = feed.rejected_feed_records(records.filter(~F.col("complete")))
        marker = bspark.range(1).select(*(F.lit(None).cast(t).alias(c) for c, t in still_open.dtypes))  # tells that this batch ran
        still_open.unionByName(marker).write.mode("overwrite").parquet(f"{out_root.rstrip('/')}/{OPEN_REJECTS}/batch={batch_id:012d}")
        feed.open_tail_chunks(chunks).write.mode("overwrite").parquet(f"{carry_root}/batch={batch_id:012d}")
        records.unpersist()
        chunks.unpersist()

    reader = (spark.readStream.schema(CHUNK_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
              .parquet(landed_dir))
    writer = reader.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_stream_rejects(spark: SparkSession, out_root: str) -> DataFrame:
    """Rejected records of a streaming ingest, those that its last batch left incomplete among them."""
    schema, root = "source STRING, ref STRING, pos BIGINT, reason STRING, batch BIGINT", out_root.rstrip("/")
    read = lambda name: spark.read.schema(schema).parquet(f"{root}/{name}")
    last = read(OPEN_REJECTS).agg(F.max("batch").alias("last"))  # one row
    still_open = read(OPEN_REJECTS).join(F.broadcast(last), F.col("batch") == F.col("last")).where("reason is not null").drop("last")
    return read("rejects").unionByName(still_open).drop("batch")


def read_landed_chat(spark: SparkSession, out_root: str) -> DataFrame:
    """Read the landed chat table (all batches) with its declared types."""
    schema = ("chunk_id BIGINT, rec_no INT, uid BIGINT, nickname STRING, level INT, text STRING, badge STRING, "
              "badge_level INT, color INT, room_id BIGINT, day DATE")
    return (spark.read.schema(schema).option("basePath", f"{out_root.rstrip('/')}/chat")
            .parquet(f"{out_root.rstrip('/')}/chat").select(*CHAT_COLUMNS))
