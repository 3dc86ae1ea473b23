"""Streaming jobs over saved price responses and landed bars.

``start_quote_landing`` lands saved 'history' responses as they arrive.  Each
micro-batch is scanned with the batch scanner and appended through the same
retry-safe landing as a batch run (identity: ticker, trade_date,
ingested_at), so a micro-batch replayed after a restart, or a response seen
twice, adds nothing: the sink is idempotent and the checkpoint records
progress.

``start_latest_prices`` keeps each fund's newest canonical bar.  The newest
canonical bar of a ticker is the greatest landed row by (trade_date,
ingested_at, open, high, low, close, volume), so a streaming ``max`` of that
struct per ticker is exact whatever the arrival order: a late row with an
older ingestion never wins, and a backfill of old days never moves the
latest bar backwards.  The state is one row per ticker.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundlake import schemas
from fundlake.operators import landing
from fundlake.session import exists, read_text, remove_own, write_text
from fundlake.sinks.lake import Lake


def land_quote_batch(lake: Lake, batch: DataFrame) -> int:
    """Land one batch of saved responses into raw quotes, skipping identities already landed."""
    rows = landing.price_rows(batch)
    return lake.append_new("raw_quotes", schemas.RAW_QUOTES, rows, landing.QUOTE_IDENTITY, landing.ingest_days(batch))


def start_quote_landing(lake: Lake, responses: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start landing a stream of saved responses into the lake's raw quote table."""
    def each(batch: DataFrame, batch_id: int) -> None:
        land_quote_batch(lake, batch)

    writer = responses.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_bars(quotes: DataFrame) -> DataFrame:
    """Per ticker, the newest canonical bar of a (streaming or static) raw quote table."""
    best = F.max(F.struct("trade_date", "ingested_at", "open", "high", "low", "close", "volume")).alias("b")
    return quotes.groupBy("ticker").agg(best).select(
        "ticker", "b.trade_date", "b.open", "b.high", "b.low", "b.close", "b.volume", "b.ingested_at"
    )


def read_latest_prices(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The newest whole version of a table kept by :func:`start_latest_prices`; None before the first one."""
    pointer = f"{table_path}/current"
    return spark.read.parquet(f"{table_path}/{read_text(spark, pointer)}") if exists(spark, pointer) else None


def latest_prices_writer(spark: SparkSession, table_path: str) -> Callable[[DataFrame, int], None]:
    """Merges a micro-batch's bars into the table as a new version and then points to it.

    A stop in any write leaves the version before readable, and the batch is merged again on
    restart, which changes nothing.  Versions of this run that no reader can still need, those
    before the last two, are removed.
    """
    made: list[str] = []

    def merge(changed: DataFrame, batch_id: int) -> None:
        current = read_latest_prices(spark, table_path)
        merged = changed if current is None else latest_bars(current.unionByName(changed))
        version = f"versions/{batch_id}-{uuid.uuid4().hex[:12]}"
        merged.write.parquet(f"{table_path}/{version}")
        write_text(spark, f"{table_path}/current", version)
        made.append(version)
        while len(made) > 2:
            remove_own(spark, f"{table_path}/{made.pop(0)}")

    return merge


def start_latest_prices(quotes: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep a table at ``table_path`` of each ticker's newest bar while landed bars stream in.

    The aggregate runs in update mode; each micro-batch's changed tickers are merged into the
    table (one row per ticker, so it stays the size of the fund universe).  Read it with
    :func:`read_latest_prices`.
    """
    writer = (
        latest_bars(quotes).writeStream.outputMode("update").foreachBatch(latest_prices_writer(quotes.sparkSession, table_path))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
