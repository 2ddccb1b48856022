"""DuckDB SQL reference implementations of the CSV readers, used by the tests to verify the Spark results."""

from tillhouse.schemas import BIGINT, DATE, FEED_LAYOUTS, TEXT, TIME

_CAST_TEMPLATES = {
    TEXT: "{0}",
    BIGINT: "IF(regexp_full_match({0}, '-?[0-9]{{1,18}}'), try_cast({0} AS BIGINT), NULL)",
    DATE: "IF(strftime(try_cast({0} AS TIMESTAMP), '%Y-%m-%d') = {0}, try_cast({0} AS TIMESTAMP), NULL)",
    TIME: "IF(strftime(try_cast({0} AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = {0}, try_cast({0} AS TIMESTAMP), NULL)",
}


def _build_fields_sql(feed: str) -> str:
    names = FEED_LAYOUTS[feed].names
    pattern = ",".join(['("(?:[^"]|"")*"|[^",]*)'] * len(names))
    text_exprs = ", ".join(
        f"""nullif(IF(raw.{name} LIKE '"%', replace(raw.{name}[2:-2], '""', '"'), raw.{name}), '') AS text_{name}"""
        for name in names
    )
    return f"""
        SELECT seq, file_name, line_no, regexp_full_match(line_text, '{pattern}') AS well_formed, {text_exprs}
        FROM (SELECT *, regexp_extract(line_text, '^{pattern}$', {names}) AS raw FROM feed_lines WHERE feed = '{feed}')
        WHERE line_text != IF(line_no = 1, '{",".join(names)}', '')"""


def _build_typed_rows_sql(feed: str) -> str:
    casts = {
        field.name: _CAST_TEMPLATES[field.dataType].format(f"text_{field.name}")
        for field in FEED_LAYOUTS[feed]
    }
    is_malformed = " OR ".join(
        f"(text_{name} IS NOT NULL AND {expr} IS NULL)" for name, expr in casts.items()
    )
    return f"""
        SELECT seq, file_name,
               CASE WHEN line_no = 1 THEN 'header' WHEN NOT well_formed THEN 'structure' WHEN {is_malformed} THEN 'value'
               END AS error,
               {", ".join(f"IF(error IS NULL, {expr}, NULL) AS {name}" for name, expr in casts.items())}
        FROM ({_build_fields_sql(feed)})"""


PRODUCT_FIELDS = _build_fields_sql("products")
READ_CUSTOMER_CSV = _build_typed_rows_sql("customers")
READ_PRODUCT_CSV = _build_typed_rows_sql("products")
READ_PURCHASE_CSV = _build_typed_rows_sql("purchases")
READ_SALES_CSV = _build_typed_rows_sql("sales")
