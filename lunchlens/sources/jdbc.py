"""Reading source tables from a relational database over JDBC.

Without partitioning options Spark reads a JDBC table through one task on one
connection. ``read_jdbc`` takes a numeric partition column with its bounds and splits the
read into ``num_partitions`` range queries that run in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POSTGRES_DRIVER = "org.postgresql.Driver"


def jdbc_url(host: str, port: int | str, database: str, subprotocol: str = "postgresql") -> str:
    """JDBC URL of a database from its host, port and name."""
    return f"jdbc:{subprotocol}://{host}:{port}/{database}"


def jdbc_options(
    url: str,
    table: str,
    user: str | None = None,
    password: str | None = None,
    driver: str | None = POSTGRES_DRIVER,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> dict[str, str]:
    """Reader options; partitioning needs the column, both bounds and a partition count.

    The bounds only set the stride of the ranges: rows outside them are still read by
    the first and last range.
    """
    opts = {"url": url, "dbtable": table, "fetchsize": str(fetch_size)}
    if driver:
        opts["driver"] = driver
    if user is not None:
        opts["user"] = user
    if password is not None:
        opts["password"] = password
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        opts.update(
            partitionColumn=partition_column,
            lowerBound=str(lower_bound),
            upperBound=str(upper_bound),
            numPartitions=str(num_partitions),
        )
    return opts


def read_jdbc(spark: SparkSession, schema: T.StructType | None = None, **options) -> DataFrame:
    """Read a whole table; ``options`` as for ``jdbc_options``.

    With ``schema`` the declared column types are forced through ``customSchema``.
    """
    opts = jdbc_options(**options)
    if schema is not None:
        opts["customSchema"] = ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)
    return spark.read.format("jdbc").options(**opts).load()


def key_bounds(spark: SparkSession, column: str, **options) -> tuple[int | None, int | None]:
    """Least and greatest value of ``column``, computed by the database in one query."""
    opts = jdbc_options(**options)
    table = opts.pop("dbtable")
    opts["query"] = f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}"
    row = spark.read.format("jdbc").options(**opts).load().first()
    return (row["lo"], row["hi"]) if row else (None, None)
