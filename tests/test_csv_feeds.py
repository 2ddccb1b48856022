"""Tests for reading and parsing CSV feeds. All input lines, including the malformed ones, are synthetic."""

import os
from datetime import datetime

from tillhouse.schemas import SCHEMAS
from tillhouse.sources.csv_feeds import read_lines, parse_typed_rows

PRODUCT_HEADER = "product_name,item_num,price,category_name,pet_type_name"


def read(spark, feed, raw_lines):
    lines = [
        (n, "file.csv", datetime(2025, 1, 1), feed, n + 2, text)
        for n, text in enumerate(raw_lines)
    ]
    rows = parse_typed_rows(
        spark.createDataFrame(lines, SCHEMAS["feed_lines"]), feed
    ).collect()
    return {raw_lines[row.seq]: row for row in rows}


def test_string_fields_are_preserved_verbatim(spark):
    long_name = 'a "b", ' * 20_000
    expected = {
        " Hay ,007,-5,NA,null": (" Hay ", "007", -5, "NA", "null"),
        '"Bowl 12"", blue",I1,"10","",': ('Bowl 12", blue', "I1", 10, None, None),
        '"""",\\,999999999999999999,",",🐟': (
            '"',
            "\\",
            999_999_999_999_999_999,
            ",",
            "🐟",
        ),
        ",,,,": (None,) * 5,
        '"'
        + long_name.replace('"', '""')
        + '",I2,1,c,p': (long_name, "I2", 1, "c", "p"),
    }
    rows = read(spark, "products", [*expected, ""])
    assert {text: row[2:] for text, row in rows.items()} == {
        text: (None, *row) for text, row in expected.items()
    }


def test_malformed_lines_have_error_and_null_fields(spark):
    malformed = [
        "a,b,1,c",
        "a,b,1,c,d,",
        '"a,b,1,c,d',
        'a"x,b,1,c,d',
        '"a"x,b,1,c,d',
        ' "a",b,1,c,d',
        " ",
    ]
    invalid_prices = ["12.50", "+1", " 1", "1 ", "1e3", "-", "١٢", "1" * 19]
    expected = dict.fromkeys(malformed, "structure") | {
        f"a,b,{price},c,d": "value" for price in invalid_prices
    }
    rows = read(spark, "products", list(expected))
    assert {text: row[2:] for text, row in rows.items()} == {
        text: (e, *(None,) * 5) for text, e in expected.items()
    }


def test_dates_and_timestamps_are_parsed_strictly(spark):
    dates = [
        "2004-02-29",
        "1500-03-01",
        "2003-02-29",
        "2004-2-9",
        "0000-01-01",
        "2004-02-09 00:00:00",
        "2004-02-09 ",
    ]
    rows = read(spark, "customers", [f"a,b,MALE,{text},c,d" for text in dates])
    birth_dates = sorted(row.birth_date for row in rows.values() if not row.error)
    assert birth_dates == [datetime(1500, 3, 1), datetime(2004, 2, 29)]

    times = [
        "2025-03-30 02:30:00",
        "2025-01-01 24:00:00",
        "2025-01-01 23:59:60",
        "2025-01-01T10:00:00",
        "2025-01-01",
    ]
    rows = read(spark, "purchases", [f"i,{text},1,1,b,a,b,a,p" for text in times])
    assert [row.date for row in rows.values() if not row.error] == [
        datetime(2025, 3, 30, 2, 30)
    ]


def test_empty_inbox_returns_no_lines(spark, tmp_path):
    assert read_lines(spark, tmp_path).collect() == []


def test_file_name_and_line_order_are_preserved_across_input_splits(
    spark, tmp_path, configure, many_slices
):
    configure({"spark.sql.files.maxPartitionBytes": "700"})
    raw_lines = [
        PRODUCT_HEADER,
        *(f"name {n},I{n},{n},c,p" if n % 9 else "" for n in range(1, 150)),
    ]
    (tmp_path / "products b+%.csv").write_bytes(
        "\r\n".join(raw_lines).encode("utf-8-sig")
    )
    (tmp_path / "products a.csv").write_bytes(("\n".join(raw_lines) + "\n").encode())
    (tmp_path / "notes.txt").write_text("not a feed")
    for file in tmp_path.iterdir():
        os.utime(file, (1_700_000_000, 1_700_000_000))

    lines = (
        read_lines(spark, tmp_path)
        .orderBy("seq")
        .select("feed", "file_name", "line_no", "line_text")
        .collect()
    )
    files = ("products a.csv", "products b+%.csv")
    assert lines == [
        ("products", file, n, text)
        for file in files
        for n, text in enumerate(raw_lines, start=1)
    ]
