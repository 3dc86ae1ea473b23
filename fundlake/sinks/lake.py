"""Folder layout of a lake and the raw, canonical and serving writers.

A lake is a root folder on shared storage:

* ``raw/<table>/ingest_date=<day>/batch=<id>/`` append-only raw tables, partitioned by
  the UTC day of ingestion, so that a retry only reads the days it touches, and by the
  landing that wrote the rows, so that a merge only reads what is new to it;
* ``canon/<table>/`` canonical tables, date-keyed ones partitioned by month;
* ``landed/<table>/`` the saved responses that a raw table already holds;
* ``merged/<table>/`` which landings each canonical table already holds;
* ``serving/`` and ``published/`` for exports and versions;
* ``reports/`` run reports.

Raw history that predates the lake (a folder of ``<table>.parquet`` files) can
be attached as ``history``: reads then see it together with the landed rows,
and it is never written to.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlake.functions import utc_day
from fundlake.operators.upsert import CHANGE
from fundlake.session import exists, folders, prepare, remove_own, shared_dir, write_text

INGEST_DAY = "ingest_date"
BATCH = "batch"
HISTORY = "history"  # stands for the attached history where landings are named
MONTH = "month"

# Canonical tables and the date column their month partition comes from.
# Keys without the partition date: an update can move such a row to another month.
MOVABLE_KEYS = {"distributions": "event_id"}
CANON_PARTITION_DATES = {"prices": "trade_date", "distributions": "ex_date", "fundamentals": "as_of"}

LEDGER = "response_id bigint, rows bigint, error boolean"


@dataclass
class Lake:
    spark: SparkSession
    root: str
    history: str | None = None

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "lake", history: str | None = None) -> "Lake":
        """A new lake below the session's shared folder."""
        prepare(spark)
        root = f"{shared_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
        return cls(spark, root, history)

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    # -- raw ----------------------------------------------------------------

    def raw_path(self, name: str) -> str:
        return self.path("raw", name)

    def _history_path(self, name: str) -> str | None:
        if self.history is None:
            return None
        p = f"{self.history.rstrip('/')}/{name}.parquet"
        return p if exists(self.spark, p) else None

    def read_raw(self, name: str, schema: T.StructType | None = None) -> DataFrame | None:
        """History and landed rows of a raw table, with the declared schema when given."""
        parts = []
        hist = self._history_path(name)
        if hist is not None:
            parts.append(self._read(hist, schema))
        landed = self.raw_path(name)
        if exists(self.spark, landed):
            parts.append(self._read(landed, schema).drop(INGEST_DAY, BATCH))
        if not parts:
            return None if schema is None else self.spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p, allowMissingColumns=True)
        return out

    def read_raw_days(self, name: str, schema: T.StructType, days: list[dt.date]) -> DataFrame:
        """Rows of a raw table ingested on the given UTC days only.

        The landed table is pruned to those ``ingest_date`` partitions, and the
        attached history gets a range filter on ``ingested_at`` that reaches
        the Parquet scan, so a landing never reads the whole history.
        """
        if not days:
            return self.spark.createDataFrame([], schema)
        start = dt.datetime.combine(min(days), dt.time(), dt.timezone.utc)
        end = dt.datetime.combine(max(days) + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
        on_days = utc_day(F.col("ingested_at")).isin(*days)
        parts = []
        hist = self._history_path(name)
        if hist is not None:
            h = self._read(hist, schema)
            parts.append(h.where((F.col("ingested_at") >= F.lit(start)) & (F.col("ingested_at") < F.lit(end)) & on_days))
        landed = self.raw_path(name)
        if exists(self.spark, landed):
            # The partition column is declared so that a folder with no partition yet reads as empty.
            with_day = T.StructType([*schema.fields, T.StructField(INGEST_DAY, T.DateType())])
            parts.append(self._read(landed, with_day).where(F.col(INGEST_DAY).isin(*days)).drop(INGEST_DAY, BATCH))
        if not parts:
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p, allowMissingColumns=True)
        return out

    def batches(self, name: str) -> list[str]:
        """The landings that a raw table consists of, the attached history included."""
        found = [folder.split("=", 1)[1] for folder in folders(self.spark, f"{self.raw_path(name)}/{INGEST_DAY}=*/{BATCH}=*")]
        return sorted({*found, *([HISTORY] if self._history_path(name) else [])})

    def read_batches(self, name: str, schema: T.StructType, batches: list[str]) -> DataFrame:
        """Rows of the given landings only; other landings' files are not read."""
        rows = self._read(self._history_path(name), schema) if HISTORY in batches else self.spark.createDataFrame([], schema)
        landed = [batch for batch in batches if batch != HISTORY]
        if landed:
            with_batch = T.StructType([*schema.fields, T.StructField(BATCH, T.StringType())])
            new = self._read(self.raw_path(name), with_batch).where(F.col(BATCH).isin(*landed)).select(*schema.fieldNames())
            rows = rows.unionByName(new) if HISTORY in batches else new
        return rows

    def _read(self, path: str, schema: T.StructType | None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    def append_raw(self, name: str, rows: DataFrame, batch: str | None = None) -> int:
        """Append rows to a raw table as one landing, partitioned by ingest day; returns the rows written.

        ``batch`` names the landing, so that its rows can be found again; it must be new to the table.
        """
        obs = Observation(f"append_{name}_{uuid.uuid4().hex[:6]}")
        counted = rows.observe(obs, F.count(F.lit(1)).alias("rows"))
        placed = counted.withColumn(INGEST_DAY, utc_day(F.col("ingested_at"))).withColumn(BATCH, F.lit(batch or f"b{uuid.uuid4().hex}"))
        placed.write.mode("append").partitionBy(INGEST_DAY, BATCH).parquet(self.raw_path(name))
        try:
            return int(obs.get.get("rows", 0))
        except Exception:
            # Spark drops the counter from a plan it proves empty; nothing was written then.
            return 0

    def append_new(self, name: str, schema: T.StructType, batch: DataFrame, identity: list[str],
                   days: list[dt.date] | None = None, batch_name: str | None = None) -> int:
        """Retry-safe append: only batch rows whose identity is not landed yet; returns the rows written.

        The identity includes ``ingested_at``, so only rows landed on the
        batch's own ingest days can collide; the check reads just those.
        ``days`` may be given by the caller (any superset of the batch's ingest
        days, e.g. those of the responses it came from, read from one column);
        otherwise they are computed from the batch.
        """
        from fundlake.operators.landing import ingest_days, not_yet_landed

        existing = self.read_raw_days(name, schema, ingest_days(batch) if days is None else days)
        return self.append_raw(name, not_yet_landed(batch, existing, identity), batch_name)

    def read_ledger(self, name: str) -> DataFrame:
        """Responses landed whole into a raw table: their id, the rows they gave and whether they were in error."""
        path = self.path("landed", name)
        return self.spark.read.schema(LEDGER).parquet(path) if exists(self.spark, path) else self.spark.createDataFrame([], LEDGER)

    def note_landed(self, name: str, entries: DataFrame) -> None:
        """Add responses to a raw table's ledger, once their rows are appended."""
        entries.select("response_id", "rows", "error").write.mode("append").parquet(self.path("landed", name))

    # -- canon --------------------------------------------------------------

    def canon_path(self, name: str) -> str:
        return self.path("canon", name)

    def read_canon(self, name: str, schema: T.StructType, months: list[str] | None = None, since: dt.date | None = None) -> DataFrame:
        """A canonical table, or only the given months of it, or those from a day's month on; other months' files are not read."""
        p = self.canon_path(name)
        if not exists(self.spark, p):
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(_with_month(schema, name)).parquet(p)
        if months is not None:
            df = df.where(F.col(MONTH).isin(*months))
        if since is not None:
            df = df.where(F.col(MONTH) >= f"{since:%Y-%m}")
        # The first column is (part of) the key; a row without it only marks a month that lost all its rows.
        return df.where(F.col(schema.fieldNames()[0]).isNotNull()).select(*schema.fieldNames())

    def months_of(self, name: str, source: DataFrame) -> list[str] | None:
        """The months that an upsert of ``source`` can touch; None for a table without months.

        These are the months of its rows and, where a key may move to another date, those
        that hold the same keys now.  The list is bounded by the calendar.
        """
        date_col = CANON_PARTITION_DATES.get(name)
        if date_col is None:
            return None
        months = source.select(F.date_format(date_col, "yyyy-MM").alias(MONTH))
        key = MOVABLE_KEYS.get(name)
        if key and exists(self.spark, self.canon_path(name)):
            held = self.spark.read.parquet(self.canon_path(name)).join(source.select(key), key, "left_semi")
            months = months.unionByName(held.select(F.col(MONTH).cast("string").alias(MONTH)))
        return sorted(row[MONTH] for row in months.distinct().collect())

    def write_upsert(self, name: str, merged: DataFrame) -> dict[str, int]:
        """Write an upsert result, rewriting only the month partitions that changed.

        ``merged`` holds whole months of the table, at least those that change.  It is staged
        once in a fresh folder, as the upsert reads the table it replaces, and removed at the
        end.  Change counts come from the staged copy and are written below ``reports/``; the months with an insert or update,
        and those that a moved row has left, are then swapped into the table with dynamic
        partition overwrite, so other months are never rewritten and no stop leaves the table
        without them.  Tables without months are rewritten whole, and only when a row changed.
        """
        date_col, target = CANON_PARTITION_DATES.get(name), self.canon_path(name)
        staging = self.path("staging", f"{name}-{uuid.uuid4().hex[:12]}")
        if date_col is None:
            merged.write.parquet(staging)
        else:
            merged.withColumn(MONTH, F.date_format(F.col(date_col), "yyyy-MM")).write.partitionBy(MONTH).parquet(staging)
        schema = merged.schema if date_col is None else T.StructType([*merged.schema.fields, T.StructField(MONTH, T.StringType())])
        staged = self.spark.read.schema(schema).parquet(staging)
        counts = {change: int(n) for change, n in staged.groupBy(CHANGE).count().collect()}
        counts = {change: counts.get(change, 0) for change in ("inserted", "updated", "unchanged", "kept")}
        rows = staged.drop(CHANGE)
        if not exists(self.spark, target):
            self._replace(rows, target, date_col is not None)
        elif date_col is None:
            if counts["inserted"] or counts["updated"]:
                self._replace(rows, target, False)
        elif months := self._changed_months(name, staged, counts["updated"] > 0):
            left = [(month,) for month in months - {row[MONTH] for row in staged.select(MONTH).distinct().collect()}]
            marks = self.spark.createDataFrame(left, f"{MONTH} string")
            self._replace(rows.where(F.col(MONTH).isin(*months)).unionByName(marks, allowMissingColumns=True), target, True)
        remove_own(self.spark, staging)
        write_text(self.spark, self.path("reports", f"upsert_{name}.json"), json.dumps(counts))
        return counts

    def _changed_months(self, name: str, staged: DataFrame, updated: bool) -> set[str]:
        changed = staged.where(F.col(CHANGE).isin("inserted", "updated"))
        months = {row[MONTH] for row in changed.select(MONTH).distinct().collect()}
        if (key := MOVABLE_KEYS.get(name)) and updated:
            # A row whose date moved to another month must also go from the month it was in.
            before = self.spark.read.parquet(self.canon_path(name)).select(key, F.col(MONTH).cast("string").alias("month_before"))
            moved = changed.join(before, key).where(F.col("month_before") != F.col(MONTH))
            months |= {row["month_before"] for row in moved.select("month_before").distinct().collect()}
        return months

    @staticmethod
    def _replace(rows: DataFrame, target: str, by_month: bool) -> None:
        writer = rows.write.mode("overwrite")
        if by_month:
            writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(MONTH)
        writer.parquet(target)

    def ensure_canon(self, name: str, schema: T.StructType) -> None:
        """Create an empty canonical table with its declared schema when it is missing."""
        target = self.canon_path(name)
        if exists(self.spark, target):
            return
        empty = self.spark.createDataFrame([], _with_month(schema, name))
        if name in CANON_PARTITION_DATES:
            empty.write.partitionBy(MONTH).parquet(target)
        else:
            empty.write.parquet(target)

    def write_table(self, relative: str, df: DataFrame, mode: str = "overwrite") -> DataFrame:
        """Write a table below the lake and return it, read back."""
        df.write.mode(mode).parquet(self.path(relative))
        return self.spark.read.schema(df.schema).parquet(self.path(relative))

    def set_rejects_apart(self, name: str, classified: DataFrame) -> DataFrame:
        """Write rows with a ``reject_reason`` in one pass, rejects and accepted rows in folders of their own.

        Returns the rows read back; a filter on ``outcome`` ('accepted' or
        'rejected') reads only that folder.
        """
        outcome = F.when(F.col("reject_reason").isNull(), "accepted").otherwise("rejected")
        marked = classified.withColumn("outcome", outcome)
        marked.write.partitionBy("outcome").parquet(self.path("classified", name))
        return self.spark.read.schema(marked.schema).parquet(self.path("classified", name))

    def report_landing(self, name: str, rows: int, errors: int) -> None:
        """Write how many rows a landing appended and how many responses were in error."""
        report = self.spark.createDataFrame([(name, rows, errors)], "table_name string, rows_appended bigint, errors bigint")
        report.coalesce(1).write.mode("overwrite").json(self.path("reports", f"landing_{name}"))


def _with_month(schema: T.StructType, name: str) -> T.StructType:
    if name not in CANON_PARTITION_DATES:
        return schema
    return T.StructType([*schema.fields, T.StructField(MONTH, T.StringType())])
