"""Session settings and shared-storage locations used by every job."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs rely on.

    Dates are UTC calendar days and timestamps are UTC instants, so the
    session zone is UTC.  Adaptive execution stays on so that joins of
    per-fund aggregates can be re-planned from runtime sizes.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    # Audit maps are keyed by normalised header; a repeated header keeps its rightmost value.
    spark.conf.set("spark.sql.mapKeyDedupPolicy", "LAST_WIN")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this is set by the deployment and every executor can reach
    it.  Only when it is unset (a local session, as in tests) a fresh local
    folder is created and registered as the checkpoint folder.
    """
    current = spark.conf.get(CHECKPOINT_CONF, None)
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
        current = tempfile.mkdtemp(prefix="fundlake-")
        spark.conf.set(CHECKPOINT_CONF, current)
        spark.sparkContext.setCheckpointDir(current)
    return current


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the shared folder for one run's outputs."""
    root = shared_dir(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str | None:
    """The local file-system path behind ``path``, or None for remote stores."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return path


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through Hadoop's file system so any store works."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def folders(spark: SparkSession, pattern: str) -> list[str]:
    """Names of the folders that match a path pattern, through Hadoop's file system; none if nothing matches."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted({status.getPath().getName() for status in fs.globStatus(hpath) or ()})


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run made and no longer needs."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def write_text(spark: SparkSession, path: str, text: str, only_new: bool = False) -> None:
    """Write a small text file (a pointer or a manifest) through Hadoop's file system.

    The text is written beside the file and then moved into place, so readers see the old
    file or the whole new one.  With ``only_new`` an existing file stays and FileExistsError
    is raised, also when two runs race for it.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    fs_package = jvm.org.apache.hadoop.fs
    target, draft = fs_package.Path(path), fs_package.Path(f"{path}.{uuid.uuid4().hex[:12]}.draft")
    out = target.getFileSystem(conf).create(draft, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    how = fs_package.Options.Rename
    options = spark.sparkContext._gateway.new_array(how, 1)
    options[0] = how.NONE if only_new else how.OVERWRITE
    context = fs_package.FileContext.getFileContext(target.getFileSystem(conf).getUri(), conf)
    try:
        context.rename(draft, target, options)
    except Exception:
        target.getFileSystem(conf).delete(draft, False)
        if only_new and exists(spark, path):
            raise FileExistsError(path) from None
        raise


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file written by :func:`write_text`."""
    local = local_path(path)
    if local is not None and os.path.exists(local):
        with open(local, encoding="utf-8") as fh:
            return fh.read()
    return "\n".join(r.value for r in spark.read.text(path).collect())
