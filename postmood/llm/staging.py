"""Intermediate tables and numbering that several operators share."""

from __future__ import annotations

import gc
import tempfile
import uuid
import zipfile
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, or its warehouse where none is set.

    Both are reachable from the driver and from every executor."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    return (folder or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package's code to the executors, once for each application,
    so that Python tasks run where it isn't installed."""
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    package = Path(__file__).resolve().parents[1]
    archive = Path(tempfile.mkdtemp(prefix="package-")) / f"{package.name}.zip"
    with zipfile.ZipFile(archive, "w") as z:
        for file in package.rglob("*.py"):
            z.write(file, file.relative_to(package.parent))
    context.addPyFile(str(archive))
    _shipped.add(context.applicationId)


_kept: dict[str, object] = {}


def kept_in_worker(name: str, make: Callable[[], object]) -> object:
    """What ``make`` returns, kept in this Python worker for its next tasks.

    A worker keeps one such thing, so those of different operators don't add up."""
    if name not in _kept:
        free_worker()
        _kept[name] = make()
    return _kept[name]


def free_worker() -> None:
    """Forget what is kept in this Python worker and return unused memory."""
    _kept.clear()
    gc.collect()
    pa.default_memory_pool().release_unused()


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a new shared table and read it back.

    Later steps then reuse the rows instead of computing them again, also
    after an executor is lost, and Spark knows the table's true size when it
    chooses between a broadcast and a shuffled join."""
    path = f"{shared_folder(df.sparkSession)}/corpus/{purpose}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, group: str, key: str, name: str, units: int) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, in column ``name``.

    A group may hold most of the rows, so it is dealt by a hash of ``key`` into
    ``units`` parts.  Each part is numbered on its own and starts where the
    part before it ends.  The table of starts has at most (groups x units)
    rows and is broadcast: call this only where the number of groups is
    bounded.  ``df`` is read twice, so it should be a stored table."""
    parts = df.withColumn("__unit", F.pmod(F.xxhash64(key), F.lit(units)).cast("int"))
    before = Window.partitionBy("__group").orderBy("__unit").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        parts.groupBy(F.col(group).alias("__group"), "__unit")
        .agg(F.count("*").alias("__rows"))
        .select("__group", F.col("__unit").alias("__part"), F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__start"))
    )
    within = Window.partitionBy(group, "__unit").orderBy(key)
    return (
        parts.withColumn("__place", F.row_number().over(within))
        .join(F.broadcast(starts), F.col(group).eqNullSafe(F.col("__group")) & (F.col("__unit") == F.col("__part")))
        .withColumn(name, F.col("__start") + F.col("__place") - 1)
        .drop("__unit", "__group", "__part", "__start", "__place")
    )
