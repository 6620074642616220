"""Reading and writing the stored tables.

Tables are Parquet folders addressed by path; ``tables_dir`` holds one ``<name>.parquet``
per source table. Readers always pass the declared schema, so Spark neither infers
types nor opens file footers to plan the scan.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lunchlens.sources.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """Location of a stored table in ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch scan of a stored source table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Batch scan of a Parquet folder; with ``schema`` an absent folder reads as empty."""
    if schema is None:
        return spark.read.parquet(path)
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:  # the folder does not exist yet
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def ensure_folder(spark: SparkSession, path: str, schema: T.StructType, partition_by: list[str] | None = None) -> None:
    """Make sure a Parquet folder exists at ``path`` without changing its rows.

    Appending zero rows creates the folder when absent and adds nothing when present,
    so no existence check (and no failing read) is needed.
    """
    writer = spark.createDataFrame([], schema).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def ensure_table(spark: SparkSession, name: str, schema: T.StructType, path: str | None = None) -> None:
    """Register a Parquet table ``name`` in the session catalog unless it exists.

    The name is bound as an identifier parameter, so it can come from configuration
    without being spliced into the statement. With ``path`` the table is external and
    its files live there.
    """
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    location = " LOCATION :path" if path else ""
    args = {"name": name, **({"path": path} if path else {})}
    spark.sql(f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({columns}) USING parquet{location}", args=args)


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` to SQL under a caller-chosen name."""
    df.createOrReplaceTempView(name)
    return df


def add_partition(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Add ``df`` to a partitioned Parquet folder as partitions whose values are new.

    With dynamic partition overwrite Spark writes the rows to a hidden staging folder and
    moves each finished partition folder into place when the job commits, so readers see
    the partition complete or not at all, and a failed job adds nothing. Callers use
    partition values not present yet (a new run or attempt id), so nothing stored is
    replaced.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_new(df: DataFrame, path: str) -> None:
    """Store ``df`` as a new Parquet folder; an existing folder is an error, never replaced."""
    df.write.mode("errorifexists").parquet(path)


def store_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to a new folder and continue from the stored copy.

    This cuts the lineage: later steps read the written files instead of recomputing
    the plan, and a lost executor only costs a re-read.
    """
    write_new(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_all(frames: dict[str, DataFrame], folder: str) -> dict[str, str]:
    """Store independent tables at the same time, each as ``folder/<name>``; return their paths by name."""
    paths = {name: f"{folder.rstrip('/')}/{name}" for name in frames}
    with ThreadPoolExecutor(max(len(frames), 1)) as pool:
        for written in [pool.submit(write_new, df, paths[name]) for name, df in frames.items()]:
            written.result()
    return paths


def publish_tables(spark: SparkSession, paths: dict[str, str], database: str) -> None:
    """Make the tables at ``paths`` those that readers find under their names in ``database``.

    Each replaces the one published before it whole. Its files stay where they are, for whoever still
    reads them, until the owner of the folder removes them.
    """
    for name, path in paths.items():
        table = f"{database}.{name}"
        ensure_table(spark, table, spark.read.parquet(path).schema, path)
        spark.sql("ALTER TABLE IDENTIFIER(:name) SET LOCATION :path", args={"name": table, "path": path})
        spark.catalog.refreshTable(table)
