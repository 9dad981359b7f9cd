"""Session helpers: the shared work folder, materialised stages and small file commits.

Intermediate tables are written as Parquet under the folder that the cluster names in
``spark.checkpoint.dir``. Written tables cut lineage, survive the loss of executors and
keep column pruning and statistics, which a cached or locally checkpointed frame does not.
"""

from __future__ import annotations

import json
import os
import re
import tempfile
import threading
import uuid

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Size in memory up to which a written table is sent whole to every executor.
BROADCAST_BYTES = 128 << 20
# Setting for how many files of a partitioned table one task may write side by side.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"

_lock = threading.Lock()
_stage_paths: dict[tuple, tuple] = {}
_stage_objects: dict[tuple, object] = {}


def ship_by_value(module) -> None:
    """Pickle the functions of ``module`` by value, so Python tasks need not import it.

    Modules whose functions run inside Python tasks (``mapInPandas``, ``applyInPandas``)
    call this, which lets the library run on workers where it is not installed.
    """
    cloudpickle.register_pickle_by_value(module)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, setting one only where none is named.

    On a cluster the folder must come from ``spark.checkpoint.dir``. In local mode, where it
    may be unset (as in unit tests), a fresh scratch folder is taken.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named:
        sc.setCheckpointDir(named)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelstats-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")


def new_path(spark: SparkSession, kind: str) -> str:
    """A fresh, never reused folder name under the shared folder."""
    return f"{shared_folder(spark)}/reelstats/{kind}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, kind: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared folder and return the written table."""
    spark = df.sparkSession
    path = new_path(spark, kind)
    df.write.parquet(path)
    return spark.read.parquet(path)


def is_small(table: DataFrame, row_bytes: int) -> bool:
    """Whether a written table, with rows of about ``row_bytes``, may be sent to every executor."""
    limit = table.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    return not limit.startswith("-") and table.count() * row_bytes <= BROADCAST_BYTES


def broadcast_if_small(table: DataFrame, row_bytes: int) -> DataFrame:
    """Mark a written table for broadcast joins if its rows, of about ``row_bytes``, are few.

    Spark judges by the size of the compressed files, and would rather shuffle the ratings. Where
    broadcasts are switched off, the table stays as it is.
    """
    return F.broadcast(table) if is_small(table, row_bytes) else table


def source_signature(spark: SparkSession, base_dir: str, tables: tuple[str, ...]) -> tuple:
    """Names, sizes and modification times of the tables' files, on any Hadoop file system."""
    sig = []
    for name in tables:
        fs, path = _fs(spark, f"{base_dir.rstrip('/')}/{name}.parquet")
        files = ([status.toString() for status in fs.listStatus(path)]
                 if fs.exists(path) else [])
        # Reading a file changes its access time only.
        sig.append((name, re.sub(r"access_time=\d+", "", "\n".join(sorted(files)))))
    return tuple(sig)


def _stage_key(spark: SparkSession, base_dir: str, name: str, tables: tuple[str, ...],
               params: tuple) -> tuple:
    folder = base_dir if "://" in base_dir else os.path.abspath(base_dir)
    return (spark.sparkContext.applicationId, folder, name, params,
            source_signature(spark, base_dir, tables))


def stage(spark: SparkSession, base_dir: str, name: str, tables: tuple[str, ...], build,
          params: tuple = (), partition_by: tuple[str, ...] = (), n_parts: int = 0) -> DataFrame:
    """Materialise ``build()`` once per session, input folder, input files and parameters.

    Later queries over the same inputs read the written table instead of recomputing it. With
    ``n_parts``, the number of different values of ``partition_by`` if they are few, each task
    keeps a file open for every part, which saves Spark from sorting the rows by part.
    """
    key = _stage_key(spark, base_dir, name, tables, params)
    with _lock:
        known = _stage_paths.get(key)
    if known is not None:
        return spark.read.schema(known[1]).parquet(known[0])
    path = new_path(spark, f"stage-{name}")
    built = build()
    # Partitioned tables without rows have no file to take a schema from.
    schema = StructType([f for f in built.schema if f.name not in partition_by]
                        + [built.schema[c] for c in partition_by])
    writer = built.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    before = spark.conf.get(OPEN_FILES)
    if n_parts:
        spark.conf.set(OPEN_FILES, n_parts)
    try:
        writer.parquet(path)
    finally:
        spark.conf.set(OPEN_FILES, before)
    with _lock:
        _stage_paths[key] = (path, schema)
    return spark.read.schema(schema).parquet(path)


def memo(spark: SparkSession, base_dir: str, name: str, tables: tuple[str, ...], build,
         params: tuple = ()):
    """Keep a built object (for example a fitted model over written tables) per session."""
    key = _stage_key(spark, base_dir, name, tables, params)
    with _lock:
        if key in _stage_objects:
            return _stage_objects[key]
    value = build()
    with _lock:
        _stage_objects[key] = value
    return value


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def raw_path(spark: SparkSession, folder: str) -> str:
    """The percent-encoded path of a folder, without its file system."""
    fs, path = _fs(spark, folder)
    return fs.makeQualified(path).toUri().getRawPath()


def write_json_atomically(spark: SparkSession, path: str, payload: dict) -> None:
    """Write a small JSON record so that readers see all of it or none of it.

    The record is written under a unique temporary name and then renamed into place.
    """
    fs, target = _fs(spark, path)
    jvm = spark._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(json.dumps(payload, sort_keys=True).encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, target):
        raise RuntimeError(f"could not commit {path}")


def write_json_once(spark: SparkSession, path: str, payload: dict) -> bool:
    """Write a small JSON record whole, or not at all and return false if the path is taken."""
    jvm, gateway = spark._jvm, spark.sparkContext._gateway
    hadoop = jvm.org.apache.hadoop.fs
    written = f"{path}.{uuid.uuid4().hex}.tmp"
    write_json_atomically(spark, written, payload)
    _, source = _fs(spark, written)
    fs, target = _fs(spark, path)
    files = hadoop.FileContext.getFileContext(fs.getUri(), spark._jsc.hadoopConfiguration())
    try:
        # Without options, a rename fails where the target exists.
        files.rename(source, target, gateway.new_array(getattr(hadoop, "Options$Rename"), 0))
    except Exception:
        if fs.exists(target):
            fs.delete(source, False)
            return False
        raise
    return True


def claim(spark: SparkSession, path: str) -> bool:
    """Create an empty file; false if it is there already."""
    fs, target = _fs(spark, path)
    try:
        fs.create(target, False).close()
    except Exception:
        if fs.exists(target):
            return False
        raise
    return True


def list_json(spark: SparkSession, folder: str) -> list[dict]:
    """Read every committed ``*.json`` record in ``folder``, ordered by file name."""
    fs, root = _fs(spark, folder)
    if not fs.exists(root):
        return []
    records = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not name.endswith(".json"):
            continue
        stream = fs.open(status.getPath())
        try:
            reader = spark._jvm.java.io.BufferedReader(
                spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            text = "".join(iter(reader.readLine, None))
        finally:
            stream.close()
        records.append((name, json.loads(text)))
    return [rec for _, rec in sorted(records, key=lambda item: item[0])]


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))
