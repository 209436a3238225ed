"""Create a data source from configuration settings."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession

from rowferry.sources.jdbc import Connection, JdbcSource
from rowferry.sources.tables import CatalogSource, FileSource, Source
from rowferry.sources.warehouse import Warehouse


def open_source(spark: SparkSession, settings: Mapping[str, Any]) -> Source:
    """Create a source whose type is selected by one of the following keys.

    ``url``: a JDBC database, with ``user``, ``password`` or ``password_variable``, ``driver``,
    ``schema``, ``connections``, ``split_columns`` and ``batch_size``.
    ``path``: a directory of files, with ``format``, ``tables`` (table names mapped to schemas) and
    ``line_breaks`` (set to false if there are no multiline CSV values, making files splittable).
    ``warehouse``: a warehouse directory managed by this library.
    ``database``: a database in the Spark catalog.
    """
    if "url" in settings:
        option_names = ("schema", "connections", "split_columns", "batch_size")
        options = {name: settings[name] for name in option_names if name in settings}
        return JdbcSource(spark, Connection.from_settings(settings), **options)
    if "path" in settings:
        file_format = settings.get("format", "parquet")
        line_breaks = settings.get("line_breaks", True)
        return FileSource(
            spark, settings["path"], file_format, settings.get("tables"), line_breaks
        )
    if "warehouse" in settings:
        return Warehouse(spark, settings["warehouse"])
    if "database" in settings:
        return CatalogSource(spark, settings["database"])
    raise ValueError(
        f"expected url, path, warehouse or database among {sorted(settings)}"
    )
