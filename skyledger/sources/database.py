"""Relational database access over JDBC. The caller supplies the URL, credentials and JDBC driver."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from urllib.parse import urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit
from pyspark.sql.types import LongType, StructType, TimestampType

from skyledger import filesystem
from skyledger.functions.times import format_utc_timestamp
from skyledger.scratch import is_single_process, get_shared_folder

BATCH_SIZE = 1000
MAX_CONNECTIONS = 8
SETTINGS_PREFIX = "spark.skyledger.jdbc."

_TIMESTAMP_TZ_TYPE = "TIMESTAMP WITH TIME ZONE"
_UTC_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Spark-to-SQL type mapping; "key" is the type of a string primary key. Each dialect lists only its overrides.
_STANDARD_TYPES = {
    "bigint": "BIGINT",
    "double": "DOUBLE PRECISION",
    "boolean": "BOOLEAN",
    "timestamp": _TIMESTAMP_TZ_TYPE,
    "string": "VARCHAR(4000)",
    "key": "VARCHAR(400)",
}
_DIALECT_TYPES = {
    "derby": {"string": "CLOB", "timestamp": "CLOB"},
    "postgresql": {"string": "TEXT"},
    "sqlserver": {
        "boolean": "BIT",
        "timestamp": "DATETIME2",
        "string": "NVARCHAR(4000)",
        "key": "NVARCHAR(400) COLLATE Latin1_General_BIN2",
    },
}


@dataclass(frozen=True)
class Database:
    """A JDBC database. ``properties`` are options like ``user`` and ``password``; ``connections`` caps parallelism."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = MAX_CONNECTIONS

    def execute(self, statement: str) -> None:
        with self._connection() as connection:
            connection.createStatement().execute(statement)

    def has_table(self, table_name: str) -> bool:
        with self._connection() as connection:
            metadata = connection.getMetaData()
            normalized_name = (
                table_name.upper()
                if metadata.storesUpperCaseIdentifiers()
                else table_name
            )
            return metadata.getTables(
                connection.getCatalog(), connection.getSchema(), normalized_name, None
            ).next()

    def create_table(
        self,
        table_name: str,
        schema: StructType,
        not_null: tuple[str, ...] = (),
        foreign_keys: Mapping[str, str] | None = None,
    ) -> None:
        """Create a table with its first column as primary key. ``foreign_keys`` maps columns to referenced tables."""
        primary_key = schema.names[0]
        definitions = []
        for column in schema:
            spark_type = column.dataType.simpleString()
            sql_type = self._types[
                (
                    "key"
                    if (column.name, spark_type) == (primary_key, "string")
                    else spark_type
                )
            ]
            definitions.append(
                f'"{column.name}" {sql_type}'
                + (" NOT NULL" if column.name in (primary_key, *not_null) else "")
            )
        definitions.append(f'PRIMARY KEY ("{primary_key}")')
        definitions += [
            f'FOREIGN KEY ("{column}") REFERENCES {table}'
            for column, table in (foreign_keys or {}).items()
        ]
        self.execute(f"CREATE TABLE {table_name} ({', '.join(definitions)})")

    def read(self, table_name: str, schema: StructType) -> DataFrame:
        """Read a table, in parallel range partitions if its primary key is a long."""
        reader = self.spark.read.format("jdbc").options(
            **self._options(table_name), fetchsize=10 * BATCH_SIZE
        )
        key_field = schema[0]
        if isinstance(key_field.dataType, LongType):
            lower_bound, upper_bound = (
                self._number(f'SELECT {agg}("{key_field.name}") FROM {table_name}')
                for agg in ("MIN", "MAX")
            )
            upper_bound = max(upper_bound, lower_bound + self.connections)
            reader = reader.options(
                partitionColumn=key_field.name,
                lowerBound=lower_bound,
                upperBound=upper_bound,
            )
        ntz_columns = self._zoneless(schema)
        df = reader.option(
            "customSchema", ", ".join(f"{column} string" for column in ntz_columns)
        ).load()
        timestamp_exprs = {
            column: concat(column, lit("Z")).cast("timestamp") for column in ntz_columns
        }
        return df.withColumns(timestamp_exprs).select(schema.names)

    def append(self, table_name: str, df: DataFrame) -> None:
        """Insert rows in batches. Each connection writes one sorted key range in a single transaction."""
        primary_key = df.columns[0]
        df = df.withColumns(
            {
                column: format_utc_timestamp(column, _UTC_TIMESTAMP_FORMAT)
                for column in self._zoneless(df.schema)
            }
        )
        partitioned_df = df.repartitionByRange(
            self.connections, primary_key
        ).sortWithinPartitions(primary_key)
        partitioned_df.write.format("jdbc").options(
            **self._options(table_name), batchsize=BATCH_SIZE
        ).save(mode="append")

    @property
    def _types(self) -> dict[str, str]:
        return _STANDARD_TYPES | _DIALECT_TYPES.get(self.url.split(":")[1], {})

    def _zoneless(self, schema: StructType) -> list[str]:
        """List timestamp columns stored without a time zone. They transfer as UTC strings, as JDBC would use the JVM's zone."""
        timestamp_columns = [
            column.name
            for column in schema
            if isinstance(column.dataType, TimestampType)
        ]
        return (
            [] if self._types["timestamp"] == _TIMESTAMP_TZ_TYPE else timestamp_columns
        )

    def _options(self, table_name: str) -> dict[str, str]:
        return {
            **self.properties,
            "url": self.url,
            "dbtable": table_name,
            "numPartitions": str(self.connections),
        }

    def _number(self, query: str) -> int:
        with self._connection() as connection:
            result_set = connection.createStatement().executeQuery(query)
            result_set.next()
            return result_set.getLong(1)

    @contextmanager
    def _connection(self) -> Iterator:
        """Open a connection with Spark's connection factory, so that drivers passed with ``--jars`` are found."""
        jvm = self.spark._jvm
        scala_options = jvm.PythonUtils.toScalaMap(self._options("unused"))
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            scala_options
        )
        connection = (
            jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
            .createConnectionFactory(options)
            .apply(-1)
        )
        try:
            yield connection
        finally:
            connection.close()


def get_configured_database(spark: SparkSession) -> Database:
    """Return the database configured by ``spark.skyledger.jdbc.*`` (``url``, ``connections``, ``user``, etc.)."""
    settings = {
        name.removeprefix(SETTINGS_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(SETTINGS_PREFIX)
    }
    if "url" not in settings:
        raise RuntimeError(
            f"Set {SETTINGS_PREFIX}url to a database that every executor can reach"
        )
    url = settings.pop("url")
    max_connections = int(settings.pop("connections", MAX_CONNECTIONS))
    return Database(spark, url, settings, max_connections)


@contextmanager
def session_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the configured database or, for a local session without one, a temporary embedded Derby database."""
    folder = filesystem.ManagedDirectory(spark, get_shared_folder(spark), "database")
    location = urlsplit(filesystem.qualify_path(spark, folder.path))
    if (
        spark.conf.get(f"{SETTINGS_PREFIX}url", None)
        or not is_single_process(spark)
        or location.scheme != "file"
    ):
        yield get_configured_database(spark)
        return
    url = f"jdbc:derby:{location.path}"
    # Prevent Derby from writing a log file to the working directory.
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    try:
        yield Database(spark, f"{url};create=true")
    finally:
        # Derby reports a successful shutdown as an exception.
        with suppress(Py4JJavaError):
            spark._jvm.java.sql.DriverManager.getConnection(f"{url};shutdown=true")
        folder.remove()
