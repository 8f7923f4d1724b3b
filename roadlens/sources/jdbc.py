"""Relational database edges over JDBC.

Connection settings (URL, user, password, driver) always come from the
caller; nothing is stored in code.  Reads of large tables are split on an
integer key into ranges so that many tasks read in parallel.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Connection:
    url: str
    properties: dict[str, str] = field(default_factory=dict)

    def options(self, **extra: str) -> dict[str, str]:
        return {"url": self.url, **self.properties, **extra}


def key_range_predicates(key: str, low: int, high: int, num_partitions: int) -> list[str]:
    """WHERE clauses that split a table into disjoint ranges of an integer ``key``.

    An index on the key serves each range.  The first and last range are open, so
    rows outside ``low`` and ``high`` are read too, and one more part holds NULL keys.
    Together the parts cover every row exactly once.
    """
    n = max(1, min(int(num_partitions), high - low + 1))
    cuts = [low + (high - low + 1) * i // n for i in range(1, n)]
    if not cuts:
        return [f"{key} IS NOT NULL", f"{key} IS NULL"]
    inner = [f"{key} >= {a} AND {key} < {b}" for a, b in zip(cuts, cuts[1:])]
    return [f"{key} < {cuts[0]}", *inner, f"{key} >= {cuts[-1]}", f"{key} IS NULL"]


def read_table(spark: SparkSession, conn: Connection, table: str, key: str | None = None,
               num_partitions: int = 64) -> DataFrame:
    """Read a whole table; with an integer ``key``, read it as ``num_partitions`` parallel ranges.

    The key's smallest and largest value are asked for first.
    """
    if key is None:
        return spark.read.format("jdbc").options(**conn.options(dbtable=table)).load()
    query = f"SELECT MIN({key}) AS low, MAX({key}) AS high FROM {table}"
    bounds = spark.read.format("jdbc").options(**conn.options(query=query)).load().first()
    low, high = (int(bound or 0) for bound in bounds)
    return spark.read.jdbc(conn.url, table, predicates=key_range_predicates(key, low, high, num_partitions),
                           properties=dict(conn.properties))


def append_table(df: DataFrame, conn: Connection, table: str, batch_size: int = 10000) -> None:
    """Append the rows of ``df``; every task writes its own partition."""
    (df.write.format("jdbc").options(**conn.options(dbtable=table, batchsize=str(batch_size)))
       .mode("append").save())


def replace_tables(tables: list[tuple[str, DataFrame]], conn: Connection,
                   cascade: bool = False) -> None:
    """Empty and reload tables, parents before children.

    Each table is truncated and refilled (keeping its definition and keys);
    with foreign keys, pass ``cascade`` for databases that need it.  The
    tables are not replaced atomically as a group: a database transaction
    spanning all of them is outside what Spark's JDBC writer offers.
    """
    for table, df in tables:
        (df.write.format("jdbc")
           .options(**conn.options(dbtable=table, truncate="true",
                                   cascadeTruncate=str(cascade).lower()))
           .mode("overwrite").save())


def snapshot_tables(spark: SparkSession, conn: Connection, tables: dict[str, str],
                    key_columns: dict[str, str], target: str) -> dict[str, DataFrame]:
    """Copy database tables to Parquet file sets, one per table, replacing older copies."""
    copies = {}
    for name, db_table in tables.items():
        df = read_table(spark, conn, db_table, key_columns.get(name))
        path = f"{target.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        copies[name] = spark.read.parquet(path)
    return copies
