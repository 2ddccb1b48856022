"""Strict CSV line parsing. Spark's CSV reader silently repairs malformed quoting, which loads must reject."""

from pyspark.sql.types import DataType

from tillhouse.schemas import BIGINT, DATE, TIME

# One RFC 4180 field, quoted or unquoted. Possessive quantifiers keep matching linear on lines of any length.
_FIELD_PATTERN = '(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Maps each declared type to its validation regex and the SQL type to cast to.
_TYPE_FORMATS = {
    BIGINT: ("-?[0-9]{1,18}", "BIGINT"),
    DATE: (_DATE_PATTERN, "TIMESTAMP_NTZ"),
    TIME: (_DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}", "TIMESTAMP_NTZ"),
}


def split_raw_fields(line: str) -> str:
    """Split `line` into fields, preserving quotes. Malformed quoting yields null."""
    return rf"""
        CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')
             WHEN {line} RLIKE r'\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z' THEN regexp_extract_all({line} || ',', r'({_FIELD_PATTERN}),', 1)
        END"""


def unquote_field(field: str) -> str:
    """Unquote and unescape a raw field, preserving whitespace. An empty field yields null."""
    return f"""
        CASE WHEN {field} IN ('', '""') THEN NULL
             WHEN startswith({field}, '"') THEN replace(substr({field}, 2, length({field}) - 2), '""', '"')
             ELSE {field}
        END"""


def parse_typed_value(text: str, data_type: DataType) -> str:
    """Parse `text` as `data_type`. An unexpected format or an invalid date or time yields null."""
    if data_type not in _TYPE_FORMATS:
        return text
    pattern, sql_type = _TYPE_FORMATS[data_type]
    return rf"IF({text} RLIKE r'\A{pattern}\z', try_cast({text} AS {sql_type}), NULL)"
