"""Snapshot and incremental reads of a source table.

The jobs take DataFrames, so a source may be Parquet, a catalog table or a
remote database read with Spark's JDBC reader. An increment is the rows with
an id above a watermark (a missing watermark is 0); the filter is pushed to
the source, as a Parquet row-group filter or a WHERE clause in the JDBC query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_increment(source: DataFrame, id_col: str, after: int | None) -> DataFrame:
    """Rows of `source` whose id is above the watermark."""
    return source.where(F.col(id_col) > int(after or 0))


def jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict,
    id_col: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int = 1,
) -> DataFrame:
    """A remote table through Spark's JDBC reader, read in parallel id ranges when bounds are given."""
    if id_col is not None and lower is not None and upper is not None and partitions > 1:
        return spark.read.jdbc(url, table, column=id_col, lowerBound=int(lower), upperBound=int(upper),
                               numPartitions=int(partitions), properties=properties)
    return spark.read.jdbc(url, table, properties=properties)


def read_snapshot(source: DataFrame, schema: str) -> DataFrame:
    """A full copy of a source, cast to the declared schema."""
    declared = T._parse_datatype_string(schema)
    return source.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])
