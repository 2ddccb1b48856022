"""Read id column statistics from Parquet footers to avoid a table scan."""

from collections.abc import Sequence
from contextlib import closing
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# Footers are read sequentially, so tables with more row groups than this fall back to a parallel scan.
MAX_ROW_GROUPS = 2_000


class RowGroup(NamedTuple):
    """Row group statistics: the row count (`rows`) and per-column min/max (`bounds`), with nulls treated as 0."""

    rows: int
    bounds: dict[str, tuple[int, int]]


def read_row_groups(df: DataFrame, columns: Sequence[str]) -> list[RowGroup] | None:
    """Return statistics for every row group in the input files of `df`.

    Return None if there are too many row groups, or if any lacks min/max statistics for `columns`.
    """
    files, row_groups = df.inputFiles(), []
    if len(files) > MAX_ROW_GROUPS:
        return None
    for file_uri in files:
        for block in _read_row_group_metadata(df.sparkSession, file_uri):
            chunks = {
                chunk.getPath().toDotString(): chunk
                for chunk in block.getColumns().toArray()
            }
            bounds = {
                column: _get_column_bounds(chunks[column]) if column in chunks else None
                for column in columns
            }
            if None in bounds.values() or len(row_groups) == MAX_ROW_GROUPS:
                return None
            row_groups.append(RowGroup(block.getRowCount(), bounds))
    return row_groups


def _read_row_group_metadata(
    spark: SparkSession, file_uri: str
) -> Sequence[JavaObject]:
    jvm = spark._jvm
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    path = getattr(jvm, "org.apache.hadoop.fs.Path")(
        getattr(jvm, "java.net.URI")(file_uri)
    )
    input_file = getattr(
        jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
    ).fromPath(path, hadoop_conf)
    options = (
        getattr(jvm, "org.apache.parquet.HadoopReadOptions")
        .builder(hadoop_conf, path)
        .build()
    )
    with closing(
        getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(
            input_file, options
        )
    ) as reader:
        return reader.getRowGroups().toArray()


def _get_column_bounds(chunk: JavaObject) -> tuple[int, int] | None:
    """Return the min/max of a signed INT64 column chunk. Other types are skipped, as Spark converts them on read."""
    physical_type = chunk.getPrimitiveType()
    statistics = chunk.getStatistics()
    logical_type = physical_type.getLogicalTypeAnnotation()
    if str(physical_type.getPrimitiveTypeName()) != "INT64" or (
        logical_type is not None and str(logical_type) != "INTEGER(64,true)"
    ):
        return None
    if not statistics.hasNonNullValue():
        return (0, 0) if statistics.getNumNulls() == chunk.getValueCount() else None
    min_value = statistics.getMin()
    max_value = statistics.getMax()
    return (
        (min_value, max_value)
        if statistics.getNumNulls() == 0
        else (min(min_value, 0), max(max_value, 0))
    )
