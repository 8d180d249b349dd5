"""Read from and write to relational databases over JDBC."""

from __future__ import annotations

import itertools
import math
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import date
from urllib.parse import urlparse

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lendmart.functions.periods import to_instant, to_local_time
from lendmart.operators.columns import (
    cast_to_schema,
    enforce_schema,
    map_columns,
    require_columns,
    require_value,
    union_by_name,
)
from lendmart.session import (
    create_local_df,
    materialise,
    is_local_mode,
    make_scratch_path,
)
from lendmart.sources.folders import Folder
from lendmart.sources.slices import Slice, jdbc_literal

_ROW_ID = "lendmart_row_id"
_DERBY_TEXT = "VARCHAR(32672)"


def quote_identifier(identifier: str) -> str:
    """Quote and escape a SQL identifier."""
    return '"' + identifier.replace('"', '""') + '"'


def quote_table(name: str) -> str:
    """Quote each part of an optionally qualified table name."""
    return ".".join(quote_identifier(part) for part in name.split("."))


@dataclass(frozen=True)
class Database:
    """A database that Spark connects to through a JDBC ``url``.

    Attributes:
        properties: Connection properties such as ``user`` and ``password``.
        max_connections: Maximum number of concurrent connections per read or write.
        rows_per_connection: Target number of rows per connection in a partitioned read.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8
    rows_per_connection: int = 25_000

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create an embedded Derby database in the session's JVM, for testing loads without a server."""
        if not is_local_mode(spark):
            raise RuntimeError(
                "Executors cannot reach an embedded database; pass a Database."
            )
        derby_dir = Folder(spark, make_scratch_path(spark, "derby"))
        derby_dir.mark("derby.log")
        path = urlparse(derby_dir.path).path
        spark._jvm.java.lang.System.setProperty(
            "derby.stream.error.file", f"{path}/derby.log"
        )
        return cls(spark, f"jdbc:derby:{path}/data;create=true")

    @property
    def is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def read_query(
        self, sql: str, schema: StructType | None = None, prefix: str = ""
    ) -> DataFrame:
        """Run ``sql`` in the database and return the result, cast to ``schema`` if given.

        Pass a leading ``WITH`` clause as ``prefix`` for databases that do not allow CTEs in a subquery.
        """
        reader = self._reader().option("query", sql)
        df = self._with_local_times(
            (reader.option("prepareQuery", prefix) if prefix else reader).load()
        )
        return df if schema is None else cast_to_schema(df, schema)

    def read_table(
        self, name: str, split_column: str | None = None, slices: Collection[Slice] = ()
    ) -> DataFrame:
        """Read a table or view. Filters and projections on the result are pushed down to the database.

        ``slices`` are added to every query as predicates, which may match a few extra rows. With
        ``split_column``, large reads are range-partitioned on that column, using one connection per range.
        """
        source = quote_table(name)
        df = self._read(source)
        if slices:
            require_columns(df, [slice_.column for slice_ in slices])
            predicates = [
                slice_.in_database(
                    quote_identifier(slice_.column), df.schema[slice_.column].dataType
                )
                for slice_ in slices
            ]
            source = f"(SELECT * FROM {source} WHERE {' AND '.join(predicates)}) sliced"
            df = self._read(source)
        return self._split(df, source, split_column) if split_column else df

    def count_rows(self, name: str) -> int:
        return int(
            self.read_query(f"SELECT COUNT(*) AS n FROM {quote_table(name)}").first()[0]
        )

    def create_table(
        self, name: str, schema: StructType, text_length: int | None = None
    ) -> None:
        """Create an empty table. Without ``text_length``, string columns use Spark's default unbounded type."""
        writer = create_local_df(self.spark, [], schema).write
        string_columns = [
            column.name for column in schema if isinstance(column.dataType, StringType)
        ]
        if string_columns and text_length:
            column_types = ", ".join(
                f"`{column_name}` VARCHAR({text_length})"
                for column_name in string_columns
            )
            writer = writer.option("createTableColumnTypes", column_types)
        writer.jdbc(self.url, quote_table(name), properties=dict(self.properties))

    def insert_rows(self, name: str, df: DataFrame) -> None:
        """Insert rows by column name. Each task commits independently, so a retry may insert duplicates."""
        if time_zone := self._shifting_zone():
            timestamp_columns = [
                column for column, dtype in df.dtypes if dtype == "timestamp_ntz"
            ]
            df = df.withColumns(
                {column: to_instant(column, time_zone) for column in timestamp_columns}
            )
        writer = df.write.options(batchsize=10_000, numPartitions=self.max_connections)
        writer.jdbc(self.url, quote_table(name), "append", dict(self.properties))

    @contextmanager
    def transaction(self) -> Iterator[Callable[..., None]]:
        """Open a transaction and yield ``execute(sql, *params)``. Commit on success and roll back on error."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)

        def execute(sql: str, *params: object) -> None:
            with closing(connection.prepareStatement(sql)) as statement:
                for index, value in enumerate(params, start=1):
                    jdbc_value = (
                        java.sql.Date.valueOf(str(value))
                        if isinstance(value, date)
                        else value
                    )
                    statement.setObject(index, jdbc_value)
                statement.executeUpdate()

        with closing(connection):
            connection.setAutoCommit(False)
            try:
                yield execute
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def execute(self, sql: str, *params: object) -> None:
        """Execute a single statement in its own transaction."""
        with self.transaction() as execute:
            execute(sql, *params)

    def _reader(self) -> DataFrameReader:
        options = {
            "url": self.url,
            "fetchsize": 10_000,
            "preferTimestampNTZ": not self._shifting_zone(),
        }
        return self.spark.read.format("jdbc").options(**{**options, **self.properties})

    def _read(self, source: str, predicates: list[str] | None = None) -> DataFrame:
        return self._with_local_times(
            self._reader().jdbc(self.url, source, predicates=predicates)
        )

    def _with_local_times(self, df: DataFrame) -> DataFrame:
        if time_zone := self._shifting_zone():
            timestamp_columns = [
                column for column, dtype in df.dtypes if dtype == "timestamp"
            ]
            df = df.withColumns(
                {
                    column: to_local_time(column, time_zone)
                    for column in timestamp_columns
                }
            )
        return df

    def _shifting_zone(self) -> str | None:
        """Return the JVM's default time zone, or ``None`` if it is UTC.

        For most databases, Spark shifts TIMESTAMP_NTZ values by that zone's offset. Transferring them as
        TIMESTAMP instead is lossless, but filters on those columns are then pushed down only through slices.
        """
        time_zone = (
            self.spark._jvm.java.time.ZoneId.systemDefault().normalized().getId()
        )
        return None if time_zone == "Z" else time_zone

    def _split(self, df: DataFrame, source: str, split_column: str) -> DataFrame:
        """Range-partition a read. Numeric and temporal columns use equal strides from min to max, avoiding a sort."""
        require_columns(df, [split_column])
        column = quote_identifier(split_column)
        stats_query = f"SELECT COUNT(*) AS n, MIN({column}) AS low, MAX({column}) AS high FROM {source}"
        row_count, lower_bound, upper_bound = self.read_query(stats_query).first()
        num_partitions = min(
            self.max_connections, math.ceil(row_count / self.rows_per_connection)
        )
        if num_partitions < 2 or lower_bound == upper_bound:
            return df
        if isinstance(lower_bound, str):
            offsets = [
                int(row_count) * i // num_partitions for i in range(1, num_partitions)
            ]
            return self._split_text(df, source, split_column, offsets)
        boundaries = [
            lower_bound + (upper_bound - lower_bound) * i // num_partitions
            for i in range(1, num_partitions)
        ]
        literals = [
            jdbc_literal(boundary) if isinstance(boundary, date) else str(boundary)
            for boundary in boundaries
        ]
        inner_predicates = [
            f"{column} >= {start} AND {column} < {stop}"
            for start, stop in itertools.pairwise(literals)
        ]
        predicates = [
            f"{column} < {literals[0]} OR {column} IS NULL",
            *inner_predicates,
            f"{column} >= {literals[-1]}",
        ]
        return self._read(source, predicates)

    def _split_text(
        self, df: DataFrame, source: str, split_column: str, offsets: list[int]
    ) -> DataFrame:
        """Range-partition on a string column. Boundaries are queried at ``offsets`` to follow the database's collation."""
        boundaries_df = union_by_name(
            self.read_query(
                f"SELECT {quote_identifier(split_column)} AS border FROM {source} ORDER BY 1 "
                f"OFFSET {offset} ROWS FETCH NEXT 1 ROWS ONLY"
            ).select(F.lit(offset).alias("place"), "border")
            for offset in offsets
        )
        column, range_dfs = df[split_column], []
        for _, boundary in sorted(boundaries_df.dropna().collect()):
            range_dfs.append(df.where(column.isNull() | (column < boundary)))
            df = df.where(column >= boundary)
        return union_by_name([*range_dfs, df])


@dataclass(frozen=True)
class JdbcTable:
    """A database table whose slices are overwritten in a single transaction.

    Spark's JDBC writer commits per task and can only overwrite entire tables. Executors therefore
    write to a staging table first, and the old slices are then deleted and the new rows inserted
    inside the database. No rows pass through the Spark driver.

    Attributes:
        split_column: Column used to partition large reads. Defaults to the slice column.
        stored_names: Mapping from declared to database column names, where they differ.
    """

    database: Database
    name: str
    schema: StructType
    slice_column: str
    split_column: str | None = None
    stored_names: Mapping[str, str] = field(default_factory=dict)

    def create(self, text_length: int = 255) -> None:
        """Create the empty table."""
        fields = [
            StructField(self._stored(f.name), f.dataType, f.nullable)
            for f in self.schema
        ]
        self.database.create_table(self.name, StructType(fields), text_length)

    def read(self) -> DataFrame:
        """Read the full table."""
        split_column = self._stored(self.split_column or self.slice_column)
        df = self.database.read_table(self.name, split_column)
        column_mapping = {self._stored(name): name for name in self.schema.names}
        return cast_to_schema(map_columns(df, column_mapping), self.schema)

    def append(self, df: DataFrame) -> int:
        """Append ``df`` to the table."""
        return self._load(enforce_schema(df, self.schema), replace=False)

    def replace_slice(self, df: DataFrame, value: object) -> int:
        """Overwrite the slice ``value`` with ``df``. The write fails if any row belongs to another slice."""
        validated_df = require_value(
            enforce_schema(df, self.schema), self.slice_column, value
        )
        return self._load(validated_df, replace=True)

    def replace_slices(self, df: DataFrame) -> int:
        """Overwrite every slice present in ``df``, matching values by the database's comparison rules."""
        return self._load(enforce_schema(df, self.schema), replace=True)

    def _load(self, df: DataFrame, replace: bool) -> int:
        slice_column = self._stored(self.slice_column)
        renamed_df = map_columns(
            df, {name: self._stored(name) for name in self.schema.names}
        )
        with_ids_df = materialise(
            renamed_df.withColumn(_ROW_ID, F.monotonically_increasing_id())
        )
        slice_counts = (
            dict(with_ids_df.groupBy(with_ids_df[slice_column]).count().collect())
            if replace
            else {}
        )
        row_count = sum(slice_counts.values()) if replace else with_ids_df.count()
        if row_count == 0:
            return 0
        staging_table = f"{self.name}_{uuid.uuid4().hex[:12]}"
        self.database.create_table(staging_table, with_ids_df.schema)
        try:
            self.database.insert_rows(staging_table, with_ids_df)
            has_duplicates = self.database.count_rows(staging_table) > row_count
            with self.database.transaction() as execute:
                for value in slice_counts:
                    execute(
                        f"DELETE FROM {quote_table(self.name)} WHERE {quote_identifier(slice_column)} = ?",
                        value,
                    )
                execute(self._insert_statement(staging_table, has_duplicates))
        finally:
            self.database.execute(f"DROP TABLE {quote_table(staging_table)}")
        return row_count

    def _insert_statement(self, staging_table: str, has_duplicates: bool) -> str:
        """Build the INSERT from staging, using row IDs to deduplicate rows from tasks retried after committing."""
        column_list = ", ".join(
            quote_identifier(self._stored(name)) for name in self.schema.names
        )
        select_list = ", ".join(self._staged(column) for column in self.schema)
        return (
            f"INSERT INTO {quote_table(self.name)} ({column_list}) SELECT {column_list} FROM "
            f"(SELECT {'DISTINCT' if has_duplicates else 'ALL'} {quote_identifier(_ROW_ID)}, {select_list} "
            f"FROM {quote_table(staging_table)}) staged"
        )

    def _staged(self, column: StructField) -> str:
        """Return the SELECT expression for a staging column. Derby stages strings as CLOBs, which are not comparable."""
        name = quote_identifier(self._stored(column.name))
        if self.database.is_derby and isinstance(column.dataType, StringType):
            return f"CAST({name} AS {_DERBY_TEXT}) AS {name}"
        return name

    def _stored(self, name: str) -> str:
        return self.stored_names.get(name, name)
