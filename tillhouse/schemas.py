"""Schemas for all tables, and the constraints that the audits check in the absence of database enforcement."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

Tables = Mapping[str, DataFrame]
"""DataFrames keyed by table name: a `Store` or a plain dict."""

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()

# Allowed values for the enum columns. Order statuses are in lifecycle order.
GENDERS = ("MALE", "FEMALE")
ORDER_STATUSES = ("CREATED", "CONFIRMED", "INVOICED", "DELIVERED")
BILLABLE_STATUSES = ("INVOICED", "DELIVERED")
POSTING_TYPES = ("ADJUSTMENT", "RECEIPT", "ISSUED")


def _row(*base_schemas: StructType, **columns: DataType) -> StructType:
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Monetary amounts are integers in minor currency units. String keys are never trimmed or case-folded.
OPERATIONAL = {
    "shop_customer": _row(
        id=BIGINT,
        first_name=TEXT,
        last_name=TEXT,
        gender=TEXT,
        birth_date=TIME,
        customer_num=TEXT,
        phone_num=TEXT,
    ),
    "product": _row(
        id=BIGINT,
        name=TEXT,
        item_num=TEXT,
        price=BIGINT,
        category_name=TEXT,
        pet_type_name=TEXT,
    ),
    "product_category": _row(id=BIGINT, name=TEXT),
    "pet_type": _row(id=BIGINT, name=TEXT),
    "bank_accounts": _row(id=BIGINT, name=TEXT, account_num=TEXT),
    "sales_order": _row(
        _row(
            id=BIGINT,
            created_date=TIME,
            customer_id=BIGINT,
            status=TEXT,
            order_num=TEXT,
            customer_num=TEXT,
        ),
        _row(
            invoice_id=BIGINT,
            invoice_date=TIME,
            customer_bank_account=TEXT,
            bank_account=TEXT,
        ),
    ),
    "sales_line": _row(
        id=BIGINT, sales_id=BIGINT, product_id=BIGINT, quantity=BIGINT, order_num=TEXT
    ),
    "invoice_line": _row(
        id=BIGINT, amount=BIGINT, product_id=BIGINT, invoice_id=BIGINT
    ),
    "inventory_transaction": _row(
        id=BIGINT,
        quantity=BIGINT,
        product_id=BIGINT,
        created_date=TIME,
        type=TEXT,
        sales_num=TEXT,
        purch_num=TEXT,
    ),
    "finance_transaction": _row(
        _row(
            id=BIGINT,
            from_bank_account=TEXT,
            to_bank_account=TEXT,
            amount=BIGINT,
            created_date=TIME,
            type=TEXT,
        ),
        _row(sales_num=TEXT, purch_num=TEXT, product_id=BIGINT),
    ),
}

# Schemas of the four CSV feeds, with columns in header order.
FEED_LAYOUTS = {
    "customers": _row(
        first_name=TEXT,
        last_name=TEXT,
        gender=TEXT,
        birth_date=DATE,
        customer_num=TEXT,
        phone_num=TEXT,
    ),
    "products": _row(
        product_name=TEXT,
        item_num=TEXT,
        price=BIGINT,
        category_name=TEXT,
        pet_type_name=TEXT,
    ),
    "purchases": _row(
        _row(item_num=TEXT, date=TIME, quantity=BIGINT, vend_price=BIGINT),
        _row(
            bank_name=TEXT,
            bank_account=TEXT,
            vend_bank_name=TEXT,
            vend_bank_account=TEXT,
            purch_num=TEXT,
        ),
    ),
    "sales": _row(
        _row(
            order_num=TEXT,
            item_num=TEXT,
            quantity=BIGINT,
            created_date=TIME,
            customer_num=TEXT,
            status=TEXT,
        ),
        _row(invoice_line_amount=BIGINT, invoice_date=TIME),
        _row(
            customer_bank_name=TEXT,
            customer_bank_account=TEXT,
            bank_name=TEXT,
            bank_account=TEXT,
        ),
    ),
}

STOCK = "inventory_transaction"
MONEY = "finance_transaction"
LEDGERS = {"stock": STOCK, "money": MONEY}
TYPED_FEEDS = {"purchases": "purchase_feed", "sales": "sales_feed"}

_DELIVERY = _row(seq=BIGINT, file_name=TEXT, delivered_at=TIME)

INPUTS = {
    "feed_lines": _row(_DELIVERY, feed=TEXT, line_no=BIGINT, line_text=TEXT),
    "purchase_feed": _row(_DELIVERY, FEED_LAYOUTS["purchases"]),
    "sales_feed": _row(_DELIVERY, FEED_LAYOUTS["sales"]),
    "shop_calls": _row(
        _row(call_id=BIGINT, called_at=TIME, call_type=TEXT),
        _row(order_num=TEXT, customer_num=TEXT, product_id=BIGINT, quantity=BIGINT),
        _row(bank_account=TEXT, customer_bank_account=TEXT, search_term=TEXT),
    ),
}

WAREHOUSE = {
    "customer_dim": OPERATIONAL["shop_customer"],
    "product_dim": _row(
        id=BIGINT,
        name=TEXT,
        item_num=TEXT,
        price=BIGINT,
        category_id=BIGINT,
        pet_type_id=BIGINT,
    ),
    "product_category_dim": OPERATIONAL["product_category"],
    "pet_type_dim": OPERATIONAL["pet_type"],
    "bank_accounts_dim": OPERATIONAL["bank_accounts"],
    "fact_product_sales": _row(
        _row(
            id=BIGINT,
            current_price=BIGINT,
            avg_sales_price=DOUBLE,
            avg_purch_price=DOUBLE,
        ),
        _row(
            avg_margin=DOUBLE,
            current_margin=DOUBLE,
            invoiced_amount=BIGINT,
            on_hand=BIGINT,
        ),
    ),
    "fact_sales": _row(
        product_id=BIGINT,
        quantity=BIGINT,
        customer_id=BIGINT,
        order_num=TEXT,
        amount=BIGINT,
        created_date=TIME,
    ),
    "fact_bank_balance": _row(
        OPERATIONAL["bank_accounts"], debit=BIGINT, credit=BIGINT
    ),
}

# Auxiliary tables that the batch jobs maintain alongside the business tables.
RECORDS = {
    "load_log": _row(
        _row(
            feed=TEXT,
            file_name=TEXT,
            delivered_at=TIME,
            first_seq=BIGINT,
            last_seq=BIGINT,
        ),
        _row(total_rows=BIGINT, bad_rows=BIGINT, accepted=BOOLEAN),
        _row(
            first_bad_seq=BIGINT,
            first_bad_line=BIGINT,
            error=TEXT,
            digest=BIGINT,
            scope=TEXT,
        ),
    ),
    "order_load_counts": _row(order_num=TEXT, rows_applied=BIGINT),
    "call_log": _row(
        call_id=BIGINT,
        called_at=TIME,
        call_type=TEXT,
        order_num=TEXT,
        outcome=TEXT,
        reason=TEXT,
    ),
    "sales_quarantine": _row(INPUTS["sales_feed"], rules=ArrayType(TEXT)),
    "purchase_quarantine": _row(INPUTS["purchase_feed"], rules=ArrayType(TEXT)),
    "line_quarantine": _row(INPUTS["feed_lines"], error=TEXT),
    "row_quarantine": _row(table_name=TEXT, row_id=BIGINT, reason=TEXT, row_json=TEXT),
    "change_log": _row(
        _row(table_name=TEXT, order_num=TEXT, product_id=BIGINT, account_num=TEXT),
        _row(
            change_type=TEXT,
            changed_columns=TEXT,
            image=TEXT,
            row_json=TEXT,
            version=BIGINT,
        ),
    ),
    "repeated_keys": _row(
        table_name=TEXT, key_name=TEXT, key_value=ArrayType(TEXT), row_count=BIGINT
    ),
    "price_history": _row(
        item_num=TEXT, version_no=INT, price=BIGINT, valid_from=TIME, valid_to=TIME
    ),
    "fact_product_stock": _row(product_id=BIGINT, on_hand=BIGINT, purch_price=DOUBLE),
}

# Tables maintained by the streaming jobs.
LIVE = {
    "live_stock": _row(
        product_id=BIGINT, on_hand=BIGINT, movements=BIGINT, last_movement=TIME
    ),
    "live_balances": _row(account_num=TEXT, debit=BIGINT, credit=BIGINT),
    "live_takings": _row(
        takings_day=DATE,
        bank_account=TEXT,
        category_name=TEXT,
        payments=BIGINT,
        amount=BIGINT,
    ),
    "live_customers": _row(
        _row(
            customer_num=TEXT,
            first_name=TEXT,
            last_name=TEXT,
            gender=TEXT,
            birth_date=TIME,
            phone_num=TEXT,
        ),
        last_seq=BIGINT,
    ),
    "live_order_lines": _row(
        _row(
            order_num=TEXT,
            product_id=BIGINT,
            quantity=BIGINT,
            amount=BIGINT,
            issued_date=TIME,
        ),
        _row(first_seq=BIGINT, billed_seq=BIGINT, last_seq=BIGINT),
    ),
    "live_orders": _row(order_num=TEXT, status=TEXT, last_seq=BIGINT),
    "live_order_calls": INPUTS["shop_calls"],
    "live_order_status": _row(
        _row(
            order_num=TEXT,
            status=TEXT,
            accepted=BIGINT,
            refused=BIGINT,
            changed_at=TIME,
        ),
        _row(last_call_id=BIGINT, has_invoice=BOOLEAN),
    ),
    "live_purchase_postings": _row(
        ledger=TEXT,
        id=BIGINT,
        purch_num=TEXT,
        product_id=BIGINT,
        created_date=TIME,
        value=BIGINT,
    ),
    "live_purchase_matches": _row(
        _row(inventory_id=BIGINT, finance_id=BIGINT, purch_num=TEXT, product_id=BIGINT),
        _row(quantity=BIGINT, amount=BIGINT, unit_cost=BIGINT),
    ),
}

SCHEMAS = OPERATIONAL | INPUTS | WAREHOUSE | RECORDS | LIVE

# Tables that must exist before they can be read. The two lookup tables are derived from the products.
REQUIRED_TABLES = {*OPERATIONAL, *INPUTS} - {"product_category", "pet_type"}

# Range-partitioned tables, mapped to the id column used for partitioning and as the merge key.
RANGE_COLUMNS = dict.fromkeys(OPERATIONAL, "id") | {"fact_product_stock": "product_id"}


def _latest_value_exprs(table: str, order_by: str) -> dict[str, str]:
    return {
        column: f"max_by({column}, {order_by})" for column in SCHEMAS[table].names[1:]
    }


# Tables stored as appended increments and aggregated on read or during compaction. Columns without an aggregate
# form the grouping key. Aggregates must be commutative and associative, like `sum` and `max_by`.
INCREMENT_AGGREGATIONS = {
    "live_stock": {
        "on_hand": "sum(on_hand)",
        "movements": "sum(movements)",
        "last_movement": "max(last_movement)",
    },
    "live_balances": {"debit": "sum(debit)", "credit": "sum(credit)"},
    "live_takings": {"payments": "sum(payments)", "amount": "sum(amount)"},
    "live_customers": _latest_value_exprs("live_customers", "struct(last_seq)"),
    "live_order_lines": {
        "quantity": "max_by(quantity, last_seq)",
        "amount": "max_by(amount, billed_seq)",
        "issued_date": "min_by(issued_date, first_seq)",
        "first_seq": "min(first_seq)",
        "billed_seq": "max(billed_seq)",
        "last_seq": "max(last_seq)",
    },
    "live_orders": _latest_value_exprs("live_orders", "last_seq"),
    "live_order_status": _latest_value_exprs("live_order_status", "accepted + refused"),
}


class ForeignKey(NamedTuple):
    """A column whose non-null values must exist in the referenced column of a parent table."""

    table: str
    column: str
    parent: str
    parent_column: str


# Foreign keys enforced by a store with constraint checks enabled. The others are only audited.
ENFORCED_FOREIGN_KEYS = (
    ForeignKey("sales_order", "customer_id", "shop_customer", "id"),
    ForeignKey("sales_line", "sales_id", "sales_order", "id"),
    ForeignKey("sales_line", "product_id", "product", "id"),
    ForeignKey("invoice_line", "invoice_id", "sales_order", "invoice_id"),
    ForeignKey("invoice_line", "product_id", "product", "id"),
    ForeignKey("inventory_transaction", "product_id", "product", "id"),
)

FOREIGN_KEYS = (
    *ENFORCED_FOREIGN_KEYS,
    ForeignKey("inventory_transaction", "sales_num", "sales_order", "order_num"),
    ForeignKey("finance_transaction", "product_id", "product", "id"),
    ForeignKey("finance_transaction", "sales_num", "sales_order", "order_num"),
    ForeignKey("purchase_feed", "item_num", "product", "item_num"),
    ForeignKey("sales_feed", "item_num", "product", "item_num"),
    ForeignKey("sales_feed", "customer_num", "shop_customer", "customer_num"),
)

UNIQUE_KEYS = (
    ("shop_customer", ("customer_num",)),
    ("product", ("item_num",)),
    ("bank_accounts", ("account_num",)),
    ("sales_order", ("order_num",)),
    ("sales_order", ("invoice_id",)),
    ("sales_line", ("sales_id", "product_id")),
    ("invoice_line", ("invoice_id", "product_id")),
    ("inventory_transaction", ("sales_num", "product_id")),
    ("inventory_transaction", ("purch_num", "product_id")),
    ("finance_transaction", ("sales_num", "product_id")),
    ("finance_transaction", ("purch_num", "product_id")),
    ("sales_feed", ("order_num", "item_num")),
    ("purchase_feed", ("purch_num", "item_num")),
)

PRIMARY_KEYS = tuple((table, ("id",)) for table in OPERATIONAL)

# Nullable columns of the operational tables.
OPTIONAL_COLUMNS = {
    "sales_order": (
        "customer_num",
        "invoice_id",
        "invoice_date",
        "customer_bank_account",
        "bank_account",
    ),
    "invoice_line": ("amount",),
    "inventory_transaction": ("sales_num", "purch_num"),
    "finance_transaction": ("sales_num", "purch_num", "product_id"),
}

ENUMERATIONS = (
    ("shop_customer", "gender", GENDERS),
    ("sales_order", "status", ORDER_STATUSES),
    ("sales_feed", "status", ORDER_STATUSES),
    ("inventory_transaction", "type", POSTING_TYPES),
    ("finance_transaction", "type", POSTING_TYPES),
)


def id_columns(table: str) -> list[str]:
    """Return the surrogate key columns of an operational table, both primary and foreign."""
    return [
        column
        for column in SCHEMAS[table].names
        if column == "id" or column.endswith("_id")
    ]


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the columns of `table` in schema order and cast them to their declared types."""
    return df.selectExpr(
        *(
            f"CAST(`{field.name}` AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in SCHEMAS[table]
        )
    )
