"""Tables the jobs read and write: Parquet folders or JDBC tables.

A job is handed a ``Table`` and never builds paths or SQL itself.  Three
operations matter to the pipeline:

* ``read``: a lazy, partitioned scan; filters and column pruning reach the
  Parquet reader or the JDBC query.
* ``read_or_empty``: only a table that does not exist reads as empty.  Any
  other failure (permissions, a broken connection) propagates, because
  treating it as empty would make an incremental job append the whole history
  again.
* ``append`` / ``replace``.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when ``path`` is missing."""
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def newest_file(spark: SparkSession, pattern: str) -> str | None:
    """The file matching ``pattern`` that was written last, if there is any."""
    fs, p = _hadoop_path(spark, pattern)
    found = [(f.getModificationTime(), f.getPath().toString()) for f in fs.globStatus(p) or []]
    # Files of one moment: the one with the highest number in its folder's name.
    number = lambda path: int(path.split("/")[-2]) if path.split("/")[-2].isdigit() else -1
    return max(found, key=lambda x: (x[0], number(x[1])))[1] if found else None


def batch_statements(table: str, incoming: str, columns: list[str]) -> list[str]:
    """The SQL that adds a batch to ``table``, for one transaction.

    The first statement takes the stream's id and the batch's number.  They are
    the key of ``<table>_batches``, so it fails for a batch that is already in."""
    listed = ", ".join(f'"{c}"' for c in columns)
    return [
        f"INSERT INTO {table}_batches (stream, batch) VALUES (?, ?)",
        f"INSERT INTO {table} ({listed}) SELECT {listed} FROM {incoming}",
    ]


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast ``df`` to ``schema``'s columns, in its order."""
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


class Table:
    """A named relation a job can read from and write to."""

    schema: T.StructType | None = None

    def exists(self, spark: SparkSession) -> bool:
        raise NotImplementedError

    def read(self, spark: SparkSession) -> DataFrame:
        raise NotImplementedError

    def append(self, df: DataFrame) -> None:
        raise NotImplementedError

    def replace(self, df: DataFrame) -> None:
        raise NotImplementedError

    def read_or_empty(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """The table, or an empty frame of ``schema`` when it does not exist."""
        if not self.exists(spark):
            return empty_frame(spark, schema)
        return conform(self.read(spark), schema)


@dataclass(frozen=True)
class ParquetTable(Table):
    """A folder (or single file) of Parquet data, with all folders in it:
    streams write each batch to a folder of its own."""

    path: str
    schema: T.StructType | None = None

    def exists(self, spark: SparkSession) -> bool:
        return path_exists(spark, self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.option("recursiveFileLookup", True)
        if self.schema is not None:
            reader = reader.schema(self.schema)
        df = reader.parquet(self.path)
        if self.schema is not None:
            df = df.select(*self.schema.fieldNames())
        return df

    def append(self, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path)

    def replace(self, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self.path)


@dataclass(frozen=True)
class JdbcTable(Table):
    """A table behind a JDBC URL.

    ``partition_column`` with bounds splits a read into ``num_partitions``
    parallel range queries; without it the read is a single query.  The
    caller supplies credentials in ``properties``; the table name is checked to
    be a plain identifier before it is used in any SQL text.
    """

    url: str
    table: str
    properties: dict = field(default_factory=dict)
    partition_column: str | None = None
    lower_bound: int | None = None
    upper_bound: int | None = None
    num_partitions: int | None = None
    schema: T.StructType | None = None

    def __post_init__(self):
        if not _IDENTIFIER.match(self.table):
            raise ValueError(f"not a plain table name: {self.table!r}")

    def _connect(self, spark: SparkSession):
        jvm = spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in self.properties.items():
            props.setProperty(k, str(v))
        driver = self.properties.get("driver")
        if driver:
            jvm.java.lang.Class.forName(driver)
        return jvm.java.sql.DriverManager.getConnection(self.url, props)

    def exists(self, spark: SparkSession) -> bool:
        conn = self._connect(spark)
        try:
            return self._has_table(conn, self.table)
        finally:
            conn.close()

    def _has_table(self, conn, table: str) -> bool:
        schema, _, name = table.rpartition(".")
        meta = conn.getMetaData()
        for candidate in (name, name.upper(), name.lower()):
            rs = meta.getTables(None, schema or None, candidate, None)
            try:
                if rs.next():
                    return True
            finally:
                rs.close()
        return False

    def write_batch(self, df: DataFrame, batch_id: int, query_id: str = "batch") -> None:
        """Append a stream's micro-batch exactly once.

        The tasks write to a table of the stream's own first, in parallel.  One
        transaction then records the batch in ``<table>_batches`` and copies its
        rows, so a batch that is run again finds itself recorded and adds
        nothing.  ``<table>`` must exist; its other columns are left empty."""
        spark, incoming = df.sparkSession, f"{self.table}_{re.sub('[^A-Za-z0-9]', '_', query_id)}"
        conn = self._connect(spark)
        try:
            if not self._has_table(conn, f"{self.table}_batches"):
                conn.createStatement().execute(
                    f"CREATE TABLE {self.table}_batches (stream VARCHAR(64) NOT NULL, batch BIGINT NOT NULL, PRIMARY KEY (stream, batch))"
                )
            seen = conn.prepareStatement(f"SELECT 1 FROM {self.table}_batches WHERE stream = ? AND batch = ?")
            seen.setString(1, query_id)
            seen.setLong(2, batch_id)
            if seen.executeQuery().next():
                return
            df.write.jdbc(self.url, incoming, mode="overwrite", properties=self.properties)
            record, copy = batch_statements(self.table, incoming, df.columns)
            conn.setAutoCommit(False)
            recorded = conn.prepareStatement(record)
            recorded.setString(1, query_id)
            recorded.setLong(2, batch_id)
            recorded.executeUpdate()
            conn.createStatement().executeUpdate(copy)
            conn.commit()
        finally:
            conn.close()

    def read(self, spark: SparkSession) -> DataFrame:
        if self.partition_column is not None:
            return spark.read.jdbc(
                self.url,
                self.table,
                column=self.partition_column,
                lowerBound=self.lower_bound,
                upperBound=self.upper_bound,
                numPartitions=self.num_partitions,
                properties=self.properties,
            )
        return spark.read.jdbc(self.url, self.table, properties=self.properties)

    def append(self, df: DataFrame) -> None:
        df.write.jdbc(self.url, self.table, mode="append", properties=self.properties)

    def replace(self, df: DataFrame) -> None:
        df.write.jdbc(self.url, self.table, mode="overwrite", properties=self.properties)


class TableFolder:
    """A folder holding one ``<name>.parquet`` per table, such as a data drop."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def table(self, name: str, schema: T.StructType | None = None) -> ParquetTable:
        return ParquetTable(f"{self.root}/{name}.parquet", schema)

    def read(self, spark: SparkSession, name: str, schema: T.StructType | None = None) -> DataFrame:
        return self.table(name, schema).read(spark)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job scratch data: the
    session's checkpoint folder, or its warehouse where none is set."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    return (folder or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the shared folder for this run."""
    return f"{shared_dir(spark)}/postmood/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` once and read it back, cutting its lineage.

    Used where a result must stay fixed after later writes change its inputs
    (for example the rows an incremental job appended in this run)."""
    schema = df.schema
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)
