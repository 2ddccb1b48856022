"""Read customer, product, purchase and sales CSV files and validate them against their schemas.

Reading has two steps. `read_lines` loads a directory as numbered raw lines with the `feed_lines` schema.
`parse_lines` parses those lines into typed rows and tags each malformed line with an error code.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.csv_fields import (
    unquote_field,
    split_raw_fields,
    parse_typed_value,
)
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ordered import POSITION, number_rows
from tillhouse.paths import SharedPath
from tillhouse.schemas import FEED_LAYOUTS, TEXT, conform_to_schema
from tillhouse.workspace import pin

# In an inbox with multiple feeds, the file name prefix identifies the feed.
FILE_PREFIXES = {
    "customers": "customer",
    "products": "product",
    "purchases": "purchase",
    "sales": "sale",
}

_CSV_NAME = r"\.(?i:csv)(\.gz|\.bz2)?$"
_CSV_GLOB = "*.[cC][sS][vV]{,.gz,.bz2}"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_LINE_COLUMNS = ("seq", "file_name", "delivered_at", "feed", "line_no", "line_text")


def list_files(
    spark: SparkSession, input_dir: str, feed: str | None = None
) -> DataFrame:
    """List the files in `input_dir` with their `feed` and `delivered_at` (modification time in UTC).

    If `feed` is omitted, it is inferred from the file name. `error` is 'not_csv' or 'unknown_feed' for skipped files.
    """
    if feed is not None and feed not in FEED_LAYOUTS:
        raise ValueError(
            f"unknown feed {feed!r}; choose from {', '.join(FEED_LAYOUTS)}"
        )
    if not (inbox := SharedPath(spark, str(input_dir))).exists():
        raise FileNotFoundError(f"no folder {input_dir}")
    cases = (
        f"WHEN startswith(lower(file_name), '{prefix}') THEN '{name}'"
        for name, prefix in FILE_PREFIXES.items()
    )
    files_df = spark.createDataFrame(
        inbox.files(), "file_name string, modified long"
    ).select(
        "file_name",
        F.expr(f"timestampadd(MILLISECOND, modified, {_EPOCH}) AS delivered_at"),
        (F.lit(feed) if feed else F.expr(f"CASE {' '.join(cases)} END")).alias("feed"),
    )
    error_expr = F.when(~F.col("file_name").rlike(_CSV_NAME), "not_csv").when(
        F.col("feed").isNull(), "unknown_feed"
    )
    return files_df.withColumn("error", error_expr)


def read_lines(
    spark: SparkSession, input_dir: str, feed: str | None = None
) -> DataFrame:
    """Read the CSV files found by `list_files` as lines, numbered by delivery time, file name and position in the file.

    Supports compressed files and LF or CRLF line endings. Large files are read in multiple splits. An empty file
    produces one empty line so that it fails header validation.
    """
    files_df = pin(
        list_files(spark, input_dir, feed).filter("error IS NULL").drop("error")
    )
    raw_df = spark.read.text(str(input_dir), pathGlobFilter=_CSV_GLOB).selectExpr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "_metadata.file_block_start AS piece",
        "monotonically_increasing_id() AS place",
        "value AS line_text",
    )
    sentinels_df = files_df.selectExpr(
        "file_name", "-1L AS piece", "0L AS place", "'' AS line_text"
    )
    joined_df = skew_join(raw_df.union(sentinels_df), files_df, ["file_name"])
    numbered_df = number_rows(
        joined_df, ["delivered_at", "file_name", "piece", "place"]
    ).withColumnRenamed(POSITION, "seq")
    seq_bounds_df = numbered_df.groupBy("file_name").agg(
        F.min("seq").alias("start"), F.max("seq").alias("end")
    )
    lines_df = skew_join(numbered_df, seq_bounds_df, ["file_name"]).filter(
        "seq > start OR start = end"
    )
    return conform_to_schema(
        lines_df.withColumn("line_no", F.expr("greatest(seq - start, 1)")), "feed_lines"
    )


def parse_lines(lines_df: DataFrame, feed: str) -> DataFrame:
    """Parse the headers and non-empty data lines of `feed`, adding its typed columns and an `error` column.

    `error` is 'header' for an invalid header, 'structure' for malformed quoting or a wrong field count, 'value'
    for a malformed number, date or timestamp, and null otherwise. With 'value', the other fields are still populated.
    """
    schema = FEED_LAYOUTS[feed]
    cast_fields = [field for field in schema if field.dataType != TEXT]
    is_malformed = " OR ".join(
        f"(text_{field.name} IS NOT NULL AND `{field.name}` IS NULL)"
        for field in cast_fields
    )
    error_expr = f"""
        CASE WHEN line_no = 1 THEN IF(line_text = '{",".join(schema.names)}', NULL, 'header')
             WHEN fields IS NULL THEN 'structure'
             WHEN {is_malformed} THEN 'value'
        END"""
    text_exprs = [
        f"{unquote_field(f'fields[{index}]')} AS text_{name}"
        for index, name in enumerate(schema.names)
    ]
    value_exprs = [
        f"{parse_typed_value(f'text_{field.name}', field.dataType)} AS `{field.name}`"
        for field in schema
    ]
    return (
        lines_df.filter(f"feed = '{feed}' AND (line_no = 1 OR line_text != '')")
        .selectExpr(*_LINE_COLUMNS, f"{split_raw_fields('line_text')} AS found")
        .selectExpr(
            *_LINE_COLUMNS,
            f"IF(line_no != 1 AND size(found) = {len(schema)}, found, NULL) AS fields",
        )
        .selectExpr("*", *text_exprs)
        .selectExpr("*", *value_exprs)
        .selectExpr(*_LINE_COLUMNS, f"{error_expr} AS error", *schema.names)
    )


def parse_typed_rows(lines_df: DataFrame, feed: str) -> DataFrame:
    """Return one row per data line or invalid header of `feed`. Data columns are null for rows with an `error`."""
    value_exprs = [
        f"IF(error IS NULL, `{name}`, NULL) AS `{name}`"
        for name in FEED_LAYOUTS[feed].names
    ]
    header = ",".join(FEED_LAYOUTS[feed].names)
    without_headers_df = lines_df.filter(f"line_no != 1 OR line_text != '{header}'")
    return parse_lines(without_headers_df, feed).selectExpr(
        "seq", "file_name", "error", *value_exprs
    )


def read_feed(spark: SparkSession, input_dir: str, feed: str) -> DataFrame:
    """Read and parse every CSV file in `input_dir` using the schema of `feed`, ready for loading."""
    return parse_lines(read_lines(spark, input_dir, feed), feed)
