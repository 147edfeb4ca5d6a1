"""Read and write relational database tables over JDBC. The JDBC driver jar must be on the classpath."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from sunledger.sources import schemas

_FETCH_SIZE = 10_000


@dataclass(frozen=True)
class Database:
    """A JDBC source and sink whose table names default to the library's schema names.

    Attributes:
        properties: Connection properties, such as `user` and `password`.
        connections: The maximum number of concurrent connections per read or write.
    """

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    def read(
        self, spark: SparkSession, schema_name: str, table: str | None = None
    ) -> DataFrame:
        """Read a table using the named schema. Time series are read in parallel, partitioned by time range."""
        schema = schemas.SCHEMAS_BY_NAME[schema_name]
        table = table or schema_name
        options = {**self._options(), "dbtable": table}
        if "time" in schema.names:
            query = f"SELECT min(time) AS earliest, max(time) AS latest FROM {table}"
            bounds_df = (
                spark.read.format("jdbc").options(**self._options(), query=query).load()
            )
            lower_bound, upper_bound = bounds_df.selectExpr(
                "string(earliest)", "string(latest)"
            ).first()
            if lower_bound is not None:
                options |= {
                    "partitionColumn": "time",
                    "lowerBound": lower_bound,
                    "upperBound": upper_bound,
                }
        return from_database(
            spark.read.format("jdbc").options(**options).load(), schema
        )

    def append(self, df: DataFrame, schema_name: str, table: str | None = None) -> None:
        """Append rows to an existing table. Inserts are not idempotent, so a task retry can write duplicates."""
        writer = (
            to_database(df, schemas.SCHEMAS_BY_NAME[schema_name])
            .write.format("jdbc")
            .mode("append")
        )
        writer.options(**self._options(), dbtable=table or schema_name).save()

    def _options(self) -> dict[str, str | int]:
        defaults = {
            "fetchsize": _FETCH_SIZE,
            "batchsize": _FETCH_SIZE,
            "numPartitions": self.connections,
        }
        return {**defaults, **self.properties, "url": self.url}


def from_database(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast database rows to `schema`, parsing arrays from JSON strings and dropping undeclared columns."""
    df = df.toDF(*map(str.lower, df.columns))
    source_types = {column.name: column.dataType for column in df.schema}

    def cast_column(column: StructField) -> Column:
        if column.name not in source_types:
            if not column.nullable:
                raise schemas.SchemaMismatchError(
                    f"The database table lacks the required column {column.name}"
                )
            return F.lit(None).cast(column.dataType)
        if isinstance(column.dataType, ArrayType) and isinstance(
            source_types[column.name], StringType
        ):
            return F.from_json(column.name, column.dataType, {"mode": "FAILFAST"})
        return F.col(column.name).cast(column.dataType)

    return df.select(*(cast_column(column).alias(column.name) for column in schema))


def to_database(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns in `schema` and serialize arrays as JSON strings."""
    array_columns = [
        column.name for column in schema if isinstance(column.dataType, ArrayType)
    ]
    return df.select(*schema.names).withColumns(
        {name: F.to_json(name) for name in array_columns}
    )
