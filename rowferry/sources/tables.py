"""Table sources backed by a directory of files or a Spark catalog database."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, DecimalType, StructType

from rowferry.functions.fragments import quote
from rowferry.session import estimate_size_bytes, run_concurrently
from rowferry.sources.files import read_files, small_table
from rowferry.sources.filesystem import Folder

COLUMN_METADATA_SCHEMA = (
    "table_name string, column_name string, column_no int, "
    "type_name string, type_length int, type_scale int"
)


class Source(ABC):
    """Base class for a collection of tables that can be listed and read by name."""

    #: Sensitive strings that must be redacted from logs and stored results.
    secrets: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    @abstractmethod
    def tables(self) -> list[str]:
        """List all table names."""

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Read a table as a DataFrame."""

    def columns(self, table: str) -> list[str]:
        """Return a table's column names without reading any rows."""
        return self.read(table).columns

    def size_in_bytes(self, table: str, df: DataFrame) -> int:
        """Estimate a table's size from ``df``, as returned by :meth:`read`, without fetching rows."""
        return estimate_size_bytes(df)

    def snapshot(self, df: DataFrame) -> DataFrame:
        """Return a snapshot of a DataFrame from this source that supports repeatable reads."""
        return df

    def catalog_columns(self) -> DataFrame:
        """Return one row per column of every table, with its ordinal position and data type."""
        table_names = self.tables()
        dfs = run_concurrently(
            self.spark, [partial(self.read, name) for name in table_names]
        )
        column_records = (
            {
                "table_name": name,
                "column_name": field.name,
                "column_no": position,
                "type_name": _format_type_name(field.dataType),
                "type_length": getattr(field.dataType, "precision", None),
                "type_scale": getattr(field.dataType, "scale", None),
            }
            for name, df in zip(table_names, dfs)
            for position, field in enumerate(df.schema, start=1)
        )
        return small_table(self.spark, COLUMN_METADATA_SCHEMA, column_records)


class FileSource(Source):
    """A directory with one file or subdirectory per table, such as ``orders`` or ``orders.parquet``.

    ``declared`` explicitly lists the tables and their schemas; a schema of None is inferred. Each CSV
    file is read by a single task unless ``line_breaks`` is False, meaning there are no multiline values.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        declared: Mapping[str, StructType | str | None] | None = None,
        line_breaks: bool = True,
    ):
        self._folder = Folder(spark, path)
        super().__init__(spark, self._folder.path)
        self._format = file_format
        self._declared = declared
        self._options = {} if line_breaks else {"multiLine": "false"}

    def tables(self) -> list[str]:
        names = self._folder.names() if self._declared is None else self._declared
        return sorted({name.removesuffix(f".{self._format}") for name in names})

    def read(self, table: str) -> DataFrame:
        name_with_extension = f"{table}.{self._format}"
        name = (
            name_with_extension if self._folder.exists(name_with_extension) else table
        )
        schema = (self._declared or {}).get(table)
        return read_files(
            self.spark, self._folder / name, self._format, schema, **self._options
        )


class CatalogSource(Source):
    """A database in the Spark catalog."""

    def tables(self) -> list[str]:
        tables_df = self.spark.sql(f"SHOW TABLES IN {self.location}").filter(
            "NOT isTemporary"
        )
        return sorted(row.tableName for row in tables_df.collect())

    def read(self, table: str) -> DataFrame:
        return self.spark.table(f"{self.location}.{quote(table)}")


def _format_type_name(data_type: DataType) -> str:
    return (
        "DECIMAL"
        if isinstance(data_type, DecimalType)
        else data_type.simpleString().upper()
    )
