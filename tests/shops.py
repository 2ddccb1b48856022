"""Build small shop datasets for tests. All names, numbers, accounts and malformed CSV text are synthetic."""

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.schemas import FEED_LAYOUTS, ORDER_STATUSES, SCHEMAS

START = datetime(2024, 1, 1)

NAMES = [
    "Chew Toy",
    "chew toy",
    "100% Hay",
    "mk_2 Cage",
    "S\\M Collar",
    'Bowl 12", blue',
    "Pâté 🐟",
    "pack%",
    "NA",
    "a\nb",
]
SEARCH_TERMS = [
    None,
    "",
    "%",
    "_",
    "Chew",
    "hew T",
    "C_ew",
    "100\\%",
    "mk\\_2",
    "S\\\\M",
    "\\Cage",
    "pack\\",
    "é _",
    "a_b",
    "🐟",
]
CATEGORIES = ["Food", "Food ", "food", "Toys, soft"]
PET_TYPES = ["Dog", "DOG", "Cat"]
ACCOUNTS = ["0123", " 0123", "123", "777", "888", "999", "4440", "5550"]
PHONES = ["555-010-0001", "(555) 0100001", "555/010/0002", "not given", "12-34", "1234"]


def day(offset: float) -> datetime:
    return START + timedelta(days=offset)


def write_shop(folder: Path, **tables: list[dict]) -> str:
    """Write each table as a Parquet file with its declared schema. Columns missing from a row are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def make_rows(table: str, *values: tuple) -> list[dict]:
    """Build row dicts from tuples in the table's column order. Omitted trailing columns are null."""
    columns = SCHEMAS[table].names
    return [dict.fromkeys(columns) | dict(zip(columns, row)) for row in values]


class RandomShop:
    """A random low-cardinality shop dataset with frequent key collisions, timestamp ties and interleaved files."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.tables = {}
        self._add_master_data()
        self._add_orders()
        self._add_ledgers()
        self.tables["purchase_feed"] = self._delivered(
            "purchases", 90, self._purchase_row
        )
        self.tables["sales_feed"] = self._delivered("sales", 160, self._sales_row)
        self._add_feed_lines()
        self._add_calls()

    def pick(self, values):
        return self.random.choice(values)

    def mostly(self, value, alternative=None, odds=0.1):
        return alternative if self.random.random() < odds else value

    def time(self):
        return day(
            self.pick([0, 0.5, 1, 31, 45, 45.25, 59, 60, 200, 393, 417, 424, 425])
        )

    def quantity(self):
        return self.pick([-3, -1, 0, 1, 1, 2, 2, 3, 7])

    def amount(self):
        return self.pick([-7, 0, 5, 99, 100, 1001, 2400, 5_000_000_001])

    def _add_master_data(self):
        birth_dates = [
            datetime(1920, 1, 1),
            datetime(2004, 2, 29),
            datetime(1995, 3, 1),
            datetime(2024, 2, 1, 12),
        ]
        self.tables["shop_customer"] = make_rows(
            "shop_customer",
            *(
                (
                    *(
                        n,
                        self.pick(NAMES),
                        self.pick(NAMES),
                        self.pick(["MALE", "FEMALE", "male"]),
                        self.pick(birth_dates),
                    ),
                    *(f"C{n}", self.mostly(f"555-020-{n:04d}", self.pick(PHONES), 0.5)),
                )
                for n in range(1, 31)
            ),
        )
        self.tables["product"] = make_rows(
            "product",
            *(
                (
                    n,
                    name,
                    f"I{n}",
                    self.pick([0, 50, 800]),
                    self.pick(CATEGORIES),
                    self.pick(PET_TYPES),
                )
                for n, name in enumerate(NAMES, start=1)
            ),
        )
        accounts = enumerate([*ACCOUNTS[1:5], "idle"], start=3)
        self.tables["bank_accounts"] = make_rows(
            "bank_accounts",
            *((n, "Old Bank", account_num) for n, account_num in accounts),
        )

    def _product_id(self):
        """Return a random product id. 9 and 10 are never used; 11 to 13 are unknown ids just above the existing ones."""
        return self.pick([1, 1, 1, 2, 3, 4, 5, 6, 7, 8, self.pick([11, 12, 13])])

    def _add_orders(self):
        self.tables["sales_order"] = make_rows(
            "sales_order",
            *(
                (
                    *(
                        n,
                        self.time(),
                        self.pick([*range(1, 12), 31]),
                        self.mostly(self.pick(ORDER_STATUSES), "LOST"),
                    ),
                    *(
                        f"O{n}",
                        self.mostly("C1"),
                        self.mostly(100 + n, odds=0.5),
                        self.mostly(self.time(), odds=0.3),
                    ),
                    *(self.mostly(self.pick(ACCOUNTS), odds=0.7), self.mostly("777")),
                )
                for n in range(1, 41)
            ),
        )
        sales_line_keys = sorted(
            {(self.random.randint(3, 43), self._product_id()) for _ in range(330)}
        )
        self.tables["sales_line"] = make_rows(
            "sales_line",
            *(
                (n, *key, self.quantity(), self.mostly(f"O{key[0]}", "O1"))
                for n, key in enumerate(sales_line_keys, start=1)
            ),
        )
        invoice_line_keys = sorted(
            {(self._product_id(), self.random.randint(101, 150)) for _ in range(400)}
        )
        self.tables["invoice_line"] = make_rows(
            "invoice_line",
            *(
                (n, self.mostly(self.amount()), *key)
                for n, key in enumerate(invoice_line_keys, start=1)
            ),
        )

    def _posting(self):
        sales_num = f"O{self.random.randint(1, 12)}"
        purch_num = f"P{self.random.randint(1, 6)}"
        references = self.pick(
            [
                (sales_num, None),
                (sales_num, None),
                (None, purch_num),
                (sales_num, purch_num),
                (None, None),
            ]
        )
        return (
            self.time(),
            self.pick(["RECEIPT", "ISSUED", "ISSUED", "ADJUSTMENT", "issued"]),
            *references,
        )

    def _transfer(self):
        return *self.random.choices(ACCOUNTS, k=2), self.amount()

    def _add_ledgers(self):
        self.tables["inventory_transaction"] = make_rows(
            "inventory_transaction",
            *(
                (
                    n,
                    self.quantity() * self.pick([1, -1]),
                    self._product_id(),
                    *self._posting(),
                )
                for n in range(1, 240)
            ),
        )
        self.tables["finance_transaction"] = make_rows(
            "finance_transaction",
            *(
                (
                    n,
                    *self._transfer(),
                    *self._posting(),
                    self.mostly(self._product_id()),
                )
                for n in range(1, 160)
            ),
        )

    def _customer_row(self):
        names = self.pick(NAMES[:-1]), self.pick(NAMES[:-1])
        return (
            *names,
            "FEMALE",
            self.time().date(),
            f"C{self.random.randint(25, 35)}",
            self.pick(PHONES),
        )

    def _product_row(self):
        classification = self.pick(
            [*CATEGORIES, f"New {self.random.randint(1, 30)}"]
        ), self.pick([*PET_TYPES, "null"])
        return (
            self.pick(NAMES[:-1]),
            f"I{self.random.randint(7, 13)}",
            self.pick([-1, 50, 800]),
            *classification,
        )

    def _bank(self):
        return self.mostly(
            self.pick(["North Bank", "South, Sons & Co", "West Bank"]), odds=0.3
        ), self.pick(ACCOUNTS)

    def _purchase_row(self, items=10):
        base_fields = (
            f"I{self.random.randint(1, items)}",
            self.time(),
            self.quantity(),
            self.pick([0, 30, 45]),
        )
        return (
            *base_fields,
            *self._bank(),
            *self._bank(),
            self.mostly(f"P{self.random.randint(4, 8)}", odds=0.2),
        )

    def _sales_row(self, items=4):
        line_key = (
            f"O{self.pick([*range(1, 11), *range(50, 58)])}",
            f"I{self.random.randint(1, items)}",
        )
        base_fields = (
            *line_key,
            self.quantity(),
            self.time(),
            f"C{self.random.randint(1, 30)}",
            self.pick(ORDER_STATUSES),
        )
        invoice = self.amount(), self.time(), *self._bank(), *self._bank()
        return *base_fields, *(
            invoice
            if base_fields[-1] in ORDER_STATUSES[2:]
            else self.mostly((None,) * 6, invoice)
        )

    def _delivered(self, feed, count, make_row):
        """Generate feed rows in occasionally interleaved files of about ten rows. About 5% have a corrupted value."""
        rows = []
        for n in range(count):
            row = dict(zip(FEED_LAYOUTS[feed].names, make_row(), strict=True))
            if self.random.random() < 0.05:
                column = self.pick(list(row))
                row[column] = (
                    self.pick([None, "odd ", ""])
                    if isinstance(row[column], str)
                    else None
                )
            file_index = (n + self.mostly(0, 3)) // 10
            rows.append(
                {
                    "seq": 7 * n - 100,
                    "file_name": f"{feed}_{99 - file_index}.csv",
                    "delivered_at": day(file_index),
                }
                | row
            )
        redelivered = [row for row in rows if row["file_name"] == rows[20]["file_name"]]
        rows += [
            row | {"seq": row["seq"] + 7 * count, "file_name": f"{feed}_again.csv"}
            for row in redelivered
        ]
        self.random.shuffle(rows)
        return rows

    def _add_feed_lines(self):
        row_factories = {
            "customers": self._customer_row,
            "products": self._product_row,
            "purchases": lambda: self._purchase_row(items=12),
            "sales": lambda: self._sales_row(items=12),
        }
        lines = []
        for feed, make_row in row_factories.items():
            columns, line_counts = FEED_LAYOUTS[feed].names, {}
            for row in sorted(
                self._delivered(feed, 120, make_row), key=lambda row: row["seq"]
            ):
                header = (
                    []
                    if row["file_name"] in line_counts
                    else [self.mostly(",".join(columns), self.pick(["", "a,b"]))]
                )
                for text in [
                    *header,
                    self._csv_line([row[column] for column in columns]),
                ]:
                    line_counts[row["file_name"]] = line_no = (
                        line_counts.get(row["file_name"], 0) + 1
                    )
                    lines.append(
                        (
                            3 * len(lines),
                            row["file_name"],
                            row["delivered_at"],
                            feed,
                            line_no,
                            text,
                        )
                    )
        self.tables["feed_lines"] = make_rows("feed_lines", *lines)

    def _csv_line(self, values):
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=self.mostly(csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
        ).writerow(values)
        line = buffer.getvalue().rstrip("\r\n")
        corrupted = [
            "",
            line + ",",
            line + ',"open',
            line[1:],
            line.replace("0", "0.", 1),
            line.replace("-01", "-32"),
        ]
        return self.mostly(line, self.pick(corrupted), 0.04)

    def _add_calls(self):
        order_call_types = [
            "create",
            "add_line",
            "add_line",
            "confirm",
            "invoice",
            "deliver",
        ]
        calls = [
            (
                *(
                    11 * n - 50,
                    self.time(),
                    self.pick([*order_call_types, "find_product_on_hand"]),
                ),
                *(
                    self.mostly(f"O{self.random.randint(20, 55)}"),
                    self.mostly(f"C{self.random.randint(20, 36)}"),
                ),
                *(self.mostly(self._product_id()), self.mostly(self.quantity())),
                *(self.mostly("777"), self.mostly("123")),
            )
            for n in range(700)
        ]
        searches = [
            (call_type, term)
            for call_type in ("find_product_by_name", "find_customer_by_name")
            for term in SEARCH_TERMS
        ]
        searches += [
            ("find_products_by_category", term)
            for term in ("Food", "Food", "Fo%", None)
        ]
        searches += [
            ("find_products_by_pet_type", term) for term in ("Cat", "dog", None)
        ]
        calls += [
            (10_000 + n, day(0), call_type, *(None,) * 6, term)
            for n, (call_type, term) in enumerate(searches)
        ]
        calls += self.random.sample(calls, 80)
        self.random.shuffle(calls)
        self.tables["shop_calls"] = make_rows("shop_calls", *calls)
