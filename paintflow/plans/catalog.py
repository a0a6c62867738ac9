"""Stored tables under their own names for SQL users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paintflow.plans.descriptions import COLUMN_DESCRIPTIONS, TABLE_DESCRIPTIONS
from paintflow.plans.store import TableStore


def _text(value: str) -> str:
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def publish_names(spark: SparkSession, store: TableStore, names: list[str]) -> None:
    """Point the view of each name at the table's committed rows, with descriptions.

    Everything that can fail is prepared first. Each name is then switched in one step, and
    a query that already runs keeps reading the rows it started with.
    """
    statements = []
    for name in names:
        rows = " UNION ALL ".join(f"SELECT * FROM parquet.`{part.path}`" for part in store.entries(name))
        columns = ", ".join(f"`{c}` COMMENT {_text(COLUMN_DESCRIPTIONS[c])}" for c in store.read(name).columns)
        statements.append(f"CREATE OR REPLACE VIEW `{name}` ({columns}) COMMENT {_text(TABLE_DESCRIPTIONS[name])} AS {rows}")
    for statement in statements:
        spark.sql(statement)


def data_dictionary(spark: SparkSession, names: list[str]) -> DataFrame:
    """One row per column of the named tables, as the catalog describes them."""
    rows = [
        (name, column.name, column.dataType, spark.catalog.getTable(name).description, column.description)
        for name in names
        for column in spark.catalog.listColumns(name)
    ]
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string, table_comment string, column_comment string")
