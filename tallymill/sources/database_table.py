"""JDBC access to billing tables in a SQL database."""

import logging
import math
import time
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from datetime import datetime
from itertools import pairwise
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, octet_length, when
from pyspark.sql.types import DoubleType, StringType, StructType

from tallymill.functions.amounts import is_finite
from tallymill.functions.times import DAY, EPOCH, Period, to_micros
from tallymill.sources.layouts import TableLayout

logger = logging.getLogger(__name__)

_STANDARD_TYPES = {
    "string": "CLOB",
    "timestamp": "TIMESTAMP",
    "double": "DOUBLE PRECISION",
    "bigint": "BIGINT",
    "int": "INTEGER",
}
# Maximum total bytes in a key's string columns. PostgreSQL is limited by its index entry size.
_STANDARD_MAX_KEY_BYTES = 4000
_POSTGRES_MAX_KEY_BYTES = 2600
_STANDARD_KEY_TYPES = {
    **_STANDARD_TYPES,
    "string": f"VARCHAR({_STANDARD_MAX_KEY_BYTES})",
}
_POSTGRES_TYPES = {**_STANDARD_TYPES, "string": "TEXT", "timestamp": "TIMESTAMPTZ"}


@dataclass(frozen=True)
class Database:
    """JDBC connection settings, with limits on parallelism, batch size and retries.

    `properties` holds credentials and any Spark JDBC options, which take precedence over the
    settings here. `table_prefix` is prepended to every table name.
    """

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_rows: int = 1000
    retries: int = 3
    table_prefix: str = ""

    @property
    def is_postgres(self) -> bool:
        return self.url.startswith("jdbc:postgresql:")


class DatabaseTable:
    """A JDBC table defined by a layout. Executors stage rows, then one transaction merges them.

    Standard SQL has no NaN or infinities. Outside PostgreSQL they are stored as null and read
    back as NaN, which billing rejects like any other non-finite value.
    """

    def __init__(
        self, spark: SparkSession, database: Database, layout: TableLayout
    ) -> None:
        self.spark = spark
        self.database = database
        self.layout = layout
        self.name = database.table_prefix + layout.name
        self._schema = StructType.fromDDL(layout.schema)
        self.columns = self._schema.fieldNames()
        self._doubles = [name for name in self.columns if self._is_a(name, DoubleType)]

    def exists(self) -> bool:
        with self._connection() as connection:
            metadata = connection.getMetaData()
            stores_uppercase = metadata.storesUpperCaseIdentifiers()
            name = self.name.upper() if stores_uppercase else self.name
            return metadata.getTables(None, connection.getSchema(), name, None).next()

    def create(self) -> None:
        """Create the table with its primary key, or add missing columns if it already exists."""
        if not self.exists():
            return self._execute(self._create_statement(self.name))
        existing = (
            self.spark.read.format("jdbc")
            .options(**self._options(self.name))
            .load()
            .columns
        )
        missing = [
            self._column_definition(name)
            for name in self.columns
            if name not in existing
        ]
        self._execute(
            *[f"ALTER TABLE {self.name} ADD COLUMN {column}" for column in missing]
        )

    def can_hold(self) -> Column:
        """Return a predicate for keys within the size limit and free of unsupported characters."""
        key_text = concat_ws(
            "", *[name for name in self.layout.key if self._is_a(name, StringType)]
        )
        if self.database.is_postgres:
            return (
                octet_length(key_text) <= _POSTGRES_MAX_KEY_BYTES
            ) & ~key_text.contains("\x00")
        return octet_length(key_text) <= _STANDARD_MAX_KEY_BYTES

    def read(self, period: Period | None = None) -> DataFrame:
        """Read the table in evenly sized JDBC partitions, optionally filtered to `period`."""
        options = self._options(self.name)
        period = period if self.layout.time else None
        if not self.database.is_postgres:
            # Standard SQL cannot compare CLOBs and ignores trailing spaces when comparing VARCHARs.
            options["pushDownPredicate"] = "false"
        predicates = self._even_ranges(period, int(options["numpartitions"]))
        df = self.spark.read.jdbc(
            self.database.url, self.name, predicates=predicates, properties=options
        )
        df = df.select(*self.columns).fillna(math.nan, self._doubles)
        return df.where(period.contains(self.layout.time)) if period else df

    def upsert(self, df: DataFrame) -> None:
        """Insert new rows and replace existing ones by key, in one idempotent transaction."""
        self._apply(self.merge_statements, df)

    def amend(self, df: DataFrame, settled: Column) -> None:
        """Upsert a micro-batch. `settled` is ignored since databases support row-level updates."""
        self.upsert(df)

    def insert_missing(self, df: DataFrame) -> None:
        """Insert the rows whose key does not exist yet, in one transaction."""

        def build_statements(staging: str) -> list[str]:
            return [
                f"{self._insert(staging)} WHERE NOT {self._has_key(self.name, of=staging)}"
            ]

        self._apply(build_statements, df)

    append = insert_missing

    def replace(
        self, df: DataFrame, where: Column, period: Period | None = None
    ) -> None:
        """Replace the stored rows matching `where` with `df`, in one transaction."""

        def build_statements(delete_staging: str, upsert_staging: str) -> list[str]:
            return [
                self._delete(delete_staging),
                *self.merge_statements(upsert_staging),
            ]

        self._apply(build_statements, self.read(period).where(where), df)

    def replace_period(self, df: DataFrame, period: Period) -> None:
        """Overwrite the stored rows in `period` with the rows of `df` in that period."""
        in_period = period.contains(self.layout.time)
        self.replace(df.where(in_period), in_period, period)

    def merge_statements(self, staging: str) -> list[str]:
        """Return the SQL statements that merge a staging table into this table."""
        if not self.database.is_postgres:
            return [self._delete(staging), self._insert(staging)]
        non_key_columns = [name for name in self.columns if name not in self.layout.key]
        updates = ", ".join(f'"{name}" = EXCLUDED."{name}"' for name in non_key_columns)
        on_conflict = f"ON CONFLICT ({_quote_identifiers(self.layout.key)}) DO UPDATE SET {updates}"
        return [f"{self._insert(staging)} {on_conflict}"]

    def _apply(
        self, build_statements: Callable[..., list[str]], *dfs: DataFrame
    ) -> None:
        """Stage `dfs` and run the SQL built for their staging tables, retrying both on failure."""
        if not self.database.is_postgres:
            finite_or_null = {
                name: when(is_finite(name), col(name)) for name in self._doubles
            }
            dfs = tuple(df.withColumns(finite_or_null) for df in dfs)
        for attempt in range(self.database.retries + 1):
            try:
                return self._apply_once(build_statements, dfs)
            except Py4JJavaError:
                if attempt == self.database.retries:
                    raise
                logger.warning("Retrying the write to %s", self.name, exc_info=True)
                time.sleep(2**attempt / 5)

    def _apply_once(
        self, build_statements: Callable[..., list[str]], dfs: Sequence[DataFrame]
    ) -> None:
        """Attempt one write. The staging primary key stops a rerun task from duplicating rows."""
        staging_tables = [f"staged_{uuid.uuid4().hex}" for _ in dfs]
        try:
            for staging, df in zip(staging_tables, dfs, strict=True):
                self._execute(self._create_statement(staging))
                writer = df.select(*self.columns).write.format("jdbc")
                writer.options(**self._options(staging)).mode("append").save()
            self._execute(*build_statements(*staging_tables))
        finally:
            for staging in staging_tables:
                with suppress(Py4JJavaError):
                    self._execute(f"DROP TABLE {staging}")

    def _insert(self, staging: str) -> str:
        column_list = _quote_identifiers(self.columns)
        return f"INSERT INTO {self.name} ({column_list}) SELECT {column_list} FROM {staging}"

    def _delete(self, staging: str) -> str:
        return f"DELETE FROM {self.name} WHERE {self._has_key(staging, of=self.name)}"

    def _has_key(self, table: str, of: str) -> str:
        join_keys = [*self.layout.key, *self._length_columns().values()]
        join_condition = " AND ".join(
            f's."{name}" = {of}."{name}"' for name in join_keys
        )
        return f"EXISTS (SELECT 1 FROM {table} s WHERE {join_condition})"

    def _length_columns(self) -> dict[str, str]:
        """Map string keys to length columns, as standard SQL comparisons ignore trailing spaces."""
        if self.database.is_postgres:
            return {}
        return {
            name: f"{name}_length"
            for name in self.layout.key
            if self._is_a(name, StringType)
        }

    def _column_definition(self, name: str) -> str:
        is_key = name in self.layout.key
        standard_types = _STANDARD_KEY_TYPES if is_key else _STANDARD_TYPES
        sql_types = _POSTGRES_TYPES if self.database.is_postgres else standard_types
        definition = f'"{name}" {sql_types[self._schema[name].dataType.simpleString()]}'
        return f"{definition} NOT NULL" if is_key else definition

    def _create_statement(self, table: str) -> str:
        key = list(self.layout.key)
        columns = [self._column_definition(name) for name in self.columns]
        for key_col, length_col in self._length_columns().items():
            columns.append(
                f'"{length_col}" INTEGER NOT NULL GENERATED ALWAYS AS (LENGTH("{key_col}"))'
            )
            key.append(length_col)
        return f"CREATE TABLE {table} ({', '.join(columns)}, PRIMARY KEY ({_quote_identifiers(key)}))"

    def _even_ranges(self, period: Period | None, num_partitions: int) -> list[str]:
        """Build partition predicates from quantiles of the time column or first key column."""
        column, condition = f'"{self.layout.time or self.layout.key[0]}"', "1 = 1"
        if period is not None:
            # Timestamp literals are parsed in a local time zone, so pad each bound by a day.
            condition = f"{column} < '{self._local_time(period.end + DAY)}'"
            if period.start.year > 1:
                condition += (
                    f" AND {column} >= '{self._local_time(period.start - DAY)}'"
                )
        (row_count,) = self._fetch(
            f"SELECT COUNT(*) FROM {self.name} WHERE {condition}"
        )
        sorted_sql = f"SELECT {column} AS v FROM {self.name} WHERE {condition} ORDER BY v OFFSET 0 ROWS"
        ranked_sql = f"SELECT ROW_NUMBER() OVER () AS n, v FROM ({sorted_sql}) o"
        stride = max(math.ceil(int(row_count) / num_partitions), 1)
        quantiles = self._fetch(
            f"SELECT v FROM ({ranked_sql}) r WHERE MOD(n, {stride}) = 0 ORDER BY n"
        )
        escaped = [
            q.replace("'", "''")
            for q in quantiles[: num_partitions - 1]
            if q is not None
        ]
        upper_bounds = [
            f"({column} IS NOT NULL AND {column} <= '{value}')" for value in escaped
        ]
        bounds = pairwise(["(1 = 0)", *dict.fromkeys(upper_bounds), "(1 = 1)"])
        return [f"{condition} AND NOT {lower} AND {upper}" for lower, upper in bounds]

    def _local_time(self, timestamp: datetime) -> str:
        return self.spark._jvm.java.sql.Timestamp(
            to_micros(timestamp - EPOCH) // 1000
        ).toString()

    def _fetch(self, query: str) -> list[str | None]:
        """Collect the first column of a small query result to the driver as strings."""
        with self._connection() as connection:
            result_set = connection.createStatement().executeQuery(query)
            return [result_set.getString(1) for _ in iter(result_set.next, False)]

    def _is_a(self, column: str, data_type: type) -> bool:
        return isinstance(self._schema[column].dataType, data_type)

    def _options(self, table: str) -> dict[str, str]:
        options = {
            "numpartitions": str(self.database.connections),
            "batchsize": str(self.database.batch_rows),
            "fetchsize": str(self.database.batch_rows),
        }
        for name, value in self.database.properties.items():
            options[name.lower() if name.lower() in options else name] = value
        return options | {"url": self.database.url, "dbtable": table}

    @contextmanager
    def _connection(self) -> Iterator[Any]:
        """Connect through Spark's JDBC connection factory so JARs from `spark-submit` are found."""
        jvm_sql = self.spark._jvm.org.apache.spark.sql
        scala_options = self.spark._jvm.PythonUtils.toScalaMap(self._options(self.name))
        jdbc_options = jvm_sql.execution.datasources.jdbc.JDBCOptions(scala_options)
        dialect = jvm_sql.jdbc.JdbcDialects.get(self.database.url)
        connection = dialect.createConnectionFactory(jdbc_options).apply(-1)
        try:
            yield connection
        finally:
            connection.close()

    def _execute(self, *statements: str) -> None:
        """Execute the statements in one transaction."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
            except Py4JJavaError:
                connection.rollback()
                raise
            connection.commit()


def _quote_identifiers(names: list[str]) -> str:
    return ", ".join(f'"{name}"' for name in names)
