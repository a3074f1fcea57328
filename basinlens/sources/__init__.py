"""Reading raw tables with declared schemas, staging, publishing and exporting.

Paths go through Hadoop's FileSystem API, so the same code works on a local disk, HDFS
or an object store.
"""

from __future__ import annotations

import hashlib
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from basinlens.schemas import RAW_SCHEMAS

log = logging.getLogger(__name__)


class MissingColumnError(ValueError):
    """A raw table lacks a declared column."""


class MissingTableError(FileNotFoundError):
    """A raw table's dataset is absent."""


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it does not exist."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def remove_own(spark: SparkSession, path: str) -> None:
    """Deletes a folder this process created earlier in the same run."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    When the session names none, a folder inside the session's warehouse is used and
    registered. On a cluster, name a folder or a warehouse that all executors share.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        sc.setCheckpointDir(d)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return str(d)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint root for this run's intermediate tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def dataset_path(spark: SparkSession, root: str, name: str) -> str | None:
    """Where a table's Parquet dataset lives under ``root``: ``name.parquet`` or ``name``."""
    for candidate in (f"{root.rstrip('/')}/{name}.parquet", f"{root.rstrip('/')}/{name}"):
        if path_exists(spark, candidate):
            return candidate
    return None


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None
               ) -> DataFrame:
    """Reads one raw table with its declared schema; extra columns are ignored.

    Fails when the dataset is absent or lacks a declared column. Only the Parquet footers
    are consulted for the check.
    """
    schema = schema or RAW_SCHEMAS[name]
    path = dataset_path(spark, root, name)
    if path is None:
        raise MissingTableError(f"no dataset for table {name!r} under {root}")
    stored = {f.name for f in spark.read.parquet(path).schema.fields}
    missing = [f.name for f in schema.fields if f.name not in stored]
    if missing:
        raise MissingColumnError(f"table {name!r} lacks declared columns {missing}")
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def load_tables(spark: SparkSession, root: str, names: list[str] | tuple[str, ...]
                ) -> dict[str, DataFrame]:
    """Reads every named table with its declared schema; all are checked before any is used."""
    return {n: read_table(spark, root, n) for n in names}


def register_views(tables: dict[str, DataFrame]) -> None:
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def source_tag(spark: SparkSession, root: str, names: list[str] | tuple[str, ...], *settings: object) -> str:
    """A short text that changes whenever a file of the named tables or a setting does."""
    seen = [*map(repr, settings)]
    for name in names:
        path = dataset_path(spark, root, name)
        if path is None:
            raise MissingTableError(f"no dataset for table {name!r} under {root}")
        fs, p = _fs_path(spark, path)
        files = fs.listFiles(p, True)
        while files.hasNext():
            f = files.next()
            seen.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(seen)).encode()).hexdigest()[:16]


def _full_name(name: str, database: str, catalog: str | None) -> str:
    return ".".join(f"`{part}`" for part in (catalog, database, name.lower()) if part)


def published_table(spark: SparkSession, name: str, database: str, catalog: str | None = None,
                    tag: str = "") -> DataFrame | None:
    """The published table, or None if there is none that was published with ``tag``."""
    full = _full_name(name, database, catalog)
    if not spark.catalog.tableExists(full):
        return None
    about = spark.sql(f"DESCRIBE TABLE EXTENDED {full}").collect()
    return spark.table(full) if any(tag in (row.data_type or "") for row in about) else None


def publish_table(df: DataFrame, name: str, database: str | None = None, catalog: str | None = None,
                  tag: str = "") -> str:
    """Replaces the catalog table ``catalog.database.name`` with ``df``; safe to repeat.

    In the session's own catalog each version is written to a folder of its own before the
    catalog points to it. A write that fails leaves the old table as it was, readers of the old
    files can finish, and files left by earlier sessions are never in the way. Other catalogs
    replace the table by their own means. ``tag`` can be asked for in ``published_table``.
    """
    spark = df.sparkSession
    database = database or spark.catalog.currentDatabase()
    full = _full_name(name, database, catalog)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {full.rpartition('.')[0]}")
    if catalog not in (None, "spark_catalog"):
        df.writeTo(full).tableProperty("source_tag", tag).createOrReplace()
        log.info("published %s", full)
        return full
    home = spark.catalog.getDatabase(full.rpartition(".")[0])
    folder = f"{home.locationUri.rstrip('/')}/_versions/{name.lower()}-{tag}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(folder)
    known = spark.catalog.tableExists(full)
    if known and spark.table(full).schema == spark.read.parquet(folder).schema:
        spark.sql(f"ALTER TABLE {full} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(full)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {full}")
        spark.sql(f"CREATE TABLE {full} USING parquet LOCATION '{folder}'")
    log.info("published %s", full)
    return full


def create_partitioned(spark: SparkSession, table: str, schema: StructType, partition: str) -> None:
    """Creates the catalog table ``database.name`` unless it exists, without any rows."""
    if spark.catalog.tableExists(table):
        return
    database, _, name = table.rpartition(".")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    home = spark.catalog.getDatabase(database).locationUri.rstrip("/")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    spark.sql(f"CREATE TABLE {table} ({columns}, `{partition}` string) USING parquet PARTITIONED BY (`{partition}`) "
              f"LOCATION '{home}/_partitioned/{name}-{uuid.uuid4().hex[:12]}'")


def replace_partitions(df: DataFrame, table: str, partition: str, values: list[str]) -> None:
    """Replaces the named partitions of a table by ``df``, which may read that table.

    The rows are first written to a new folder, and the catalog points each partition there
    afterwards. So a write that fails leaves every old partition as it was. A named partition
    without rows goes.
    """
    spark = df.sparkSession
    folder = f"{_location(spark, table)}-versions/{uuid.uuid4().hex[:12]}"
    df.write.partitionBy(partition).parquet(folder)
    written = set(list_dir(spark, folder))
    known = {r.partition for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    for value in values:
        name, spec = f"{partition}={value}", f"PARTITION (`{partition}` = '{value}')"
        if name not in written:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {spec}")
        elif name in known:
            spark.sql(f"ALTER TABLE {table} {spec} SET LOCATION '{folder}/{name}'")
        else:
            spark.sql(f"ALTER TABLE {table} ADD {spec} LOCATION '{folder}/{name}'")
    spark.catalog.refreshTable(table)


def _location(spark: SparkSession, table: str) -> str:
    about = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'")
    return about.first().data_type.rstrip("/")


COUNT_SCHEMA = StructType([StructField("table_name", StringType()),
                           StructField("row_count", LongType())])


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of every table, one row each, computed as distributed counts."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stage_datasets(spark: SparkSession, src_root: str, dst_root: str,
                   names: list[str] | tuple[str, ...]) -> DataFrame:
    """Copies each readable source dataset to ``dst_root/name``, replacing the staged copy.

    A source equal to its destination is refused before any write. The source is read in
    full (materialised to the checkpoint folder) before the destination is replaced, so an
    unreadable source never costs the old copy; an absent or unreadable source is skipped
    and its destination left untouched.
    """
    if _same_path(spark, src_root, dst_root):
        raise ValueError("source and destination roots are the same")
    checkpoint_root(spark)
    rows = []
    for name in names:
        src = dataset_path(spark, src_root, name)
        dst = f"{dst_root.rstrip('/')}/{name}"
        if src is None or _same_path(spark, src, dst):
            rows.append((name, "skipped", None, None))
            continue
        try:
            data = spark.read.parquet(src).checkpoint(eager=True)
        except Exception as err:  # an unreadable source is skipped, not fatal
            log.warning("skipping %s: %s", name, err)
            rows.append((name, "skipped", None, None))
            continue
        data.write.mode("overwrite").parquet(dst)
        staged = spark.read.parquet(dst)
        rows.append((name, "copied", staged.count(), len(staged.inputFiles())))
    schema = "table_name string, status string, row_count bigint, file_count bigint"
    return spark.createDataFrame(rows, schema)


def _same_path(spark: SparkSession, a: str, b: str) -> bool:
    fa, pa = _fs_path(spark, a)
    fb, pb = _fs_path(spark, b)
    return str(fa.makeQualified(pa)).rstrip("/") == str(fb.makeQualified(pb)).rstrip("/")


def export_csv(table: DataFrame, path: str) -> DataFrame:
    """Writes a small, already ordered table as one UTF-8 CSV file with a header, and
    returns its read-back. Meant for bounded outputs such as a shortlist."""
    table.coalesce(1).write.mode("overwrite").option("header", True).option(
        "encoding", "UTF-8").csv(path)
    return table.sparkSession.read.option("header", True).schema(table.schema).csv(path)
