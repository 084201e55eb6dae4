"""The warehouse: seven typed catalog tables in one database, and their lifecycle.

* `reset` drops each table if present and creates it empty with its declared
  types (no IF NOT EXISTS: a reset always starts clean);
* `append` adds rows, matching columns by name and table order; every write
  appends, so running a load twice without a reset doubles the staging tables;
* `table` reads a stored table back;
* a table can be stored in partitions (`store_in_partitions`), and
  `replace_partitions` then writes some of them anew and leaves the others.

Tables are Parquet; the database has an explicit location so it can sit on any
Hadoop-compatible shared file system.
"""

from __future__ import annotations

import re
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playmart import schemas
from playmart.session import new_work_dir, setting

_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


class Warehouse:
    """The seven warehouse tables of one database."""

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        tables: dict[str, StructType] | None = None,
    ):
        if not _IDENTIFIER.match(database):
            raise ValueError(f"not a plain database name: {database!r}")
        self.spark = spark
        self.database = database
        self.tables = dict(tables or schemas.WAREHOUSE_TABLES)
        # Side tables (quarantines, load records) that are not part of the audit.
        self.side_tables: dict[str, StructType] = {}
        # Per partitioned table: the partition column, its type and the SQL expression that fills it.
        self.partitions: dict[str, tuple[str, str, str]] = {}

    @classmethod
    def create(cls, spark: SparkSession, database: str, location: str) -> "Warehouse":
        """Create (if needed) the database at `location` and return its warehouse."""
        if not _IDENTIFIER.match(database):
            raise ValueError(f"not a plain database name: {database!r}")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
        return cls(spark, database)

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "warehouse") -> "Warehouse":
        """A new, empty database in a new folder under the session's work root."""
        database = f"{label}_{uuid.uuid4().hex[:12]}"
        return cls.create(spark, database, new_work_dir(spark, label))

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def drop_tables(self) -> None:
        for name in self.tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")

    def store_in_partitions(self, name: str, column: str, kind: str, rule: str) -> None:
        """Store a table, once it is created, in partitions by an SQL expression of its rows."""
        self.partitions[name] = column, kind, rule

    def _create(self, name: str, schema: StructType) -> None:
        if name not in self.partitions:
            self.spark.catalog.createTable(f"{self.database}.{name}", source="parquet", schema=schema)
            return
        column, kind, _ = self.partitions[name]
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        self.spark.sql(
            f"CREATE TABLE {self.qualified(name)} ({columns}, `{column}` {kind}) USING parquet PARTITIONED BY (`{column}`)"
        )

    def create_tables(self) -> None:
        for name, schema in self.tables.items():
            self._create(name, schema)

    def reset(self) -> None:
        """Drop every table if present, then create all of them empty."""
        self.drop_tables()
        self.create_tables()

    def add_side_table(self, name: str, schema: StructType) -> None:
        """Create a side table if it does not exist yet (kept across resets)."""
        self.side_tables[name] = schema
        if not self.spark.catalog.tableExists(f"{self.database}.{name}"):
            self._create(name, schema)

    def _schema(self, name: str) -> StructType:
        return self.tables[name] if name in self.tables else self.side_tables[name]

    def _rows(self, df: DataFrame, name: str) -> DataFrame:
        """The rows as stored: columns in table order, those of a partition side by side."""
        columns = [F.col(f.name) for f in self._schema(name).fields]
        if name not in self.partitions:
            return df.select(*columns)
        column, kind, rule = self.partitions[name]
        # Few files a partition: adaptive execution also splits a large partition over several tasks.
        return df.select(*columns, F.expr(rule).cast(kind).alias(column)).hint("rebalance", column)

    def append(self, df: DataFrame, name: str) -> None:
        """Append rows to a table; columns are matched by name.

        A failing job publishes no file, so the table keeps its previous
        content when the rows cannot be computed (for instance a bad value).
        """
        self._rows(df, name).write.insertInto(self.qualified(name), overwrite=False)

    def replace_partitions(self, df: DataFrame, name: str) -> None:
        """Write the partitions that occur in `df` anew; Spark removes their earlier files."""
        with setting(self.spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
            self._rows(df, name).write.insertInto(self.qualified(name), overwrite=True)

    def drop_partition(self, name: str, value: int | str) -> None:
        column = self.partitions[name][0]
        literal = "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'" if isinstance(value, str) else value
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} DROP IF EXISTS PARTITION (`{column}` = {literal})")

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def stored(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in self.tables}

    def describe(self) -> DataFrame:
        """One row per column of every table: position, name, declared type and
        the table's current row count."""
        rows = []
        for name in self.tables:
            columns = self.spark.catalog.listColumns(f"{self.database}.{name}")
            for ordinal, column in enumerate(columns, start=1):
                rows.append((name, ordinal, column.name, column.dataType.upper()))
        layout = self.spark.createDataFrame(
            rows, "table_name STRING, ordinal INT, column_name STRING, data_type STRING"
        )
        counts = reduce(
            DataFrame.unionByName,
            [
                self.table(name).agg(F.count(F.lit(1)).alias("table_rows"))
                .select(F.lit(name).alias("table_name"), "table_rows")
                for name in self.tables
            ],
        )
        return layout.join(F.broadcast(counts), "table_name").select(
            "table_name", "ordinal", "column_name", "data_type", "table_rows"
        )
