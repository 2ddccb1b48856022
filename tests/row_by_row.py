"""In-memory reference implementation for the batch jobs, applying the business rules one row or call at a time."""

import copy
from collections import Counter, defaultdict

from tillhouse.schemas import OPERATIONAL, ORDER_STATUSES, SCHEMAS

_BILLING_COLUMNS = (
    "invoice_line_amount",
    "invoice_date",
    "customer_bank_account",
    "bank_account",
)


class ReferenceShop:
    def __init__(self, tables: dict[str, list[dict]]):
        self.tables = {
            name: copy.deepcopy(tables.get(name, [])) for name in OPERATIONAL
        }
        self.last_id = 1_000_000

    def find(self, table, **key):
        return [
            row
            for row in self.tables[table]
            if all(v is not None and row[k] == v for k, v in key.items())
        ]

    def first(self, table, **key):
        return next(iter(self.find(table, **key)), None)

    def fresh_id(self):
        self.last_id += 1
        return self.last_id

    def insert(self, table, **values):
        self.tables[table].append(
            dict.fromkeys(SCHEMAS[table].names) | values | {"id": self.fresh_id()}
        )
        return self.tables[table][-1]

    def upsert(self, table, key, updates, **on_insert):
        rows = self.find(table, **key) or [self.insert(table, **key, **on_insert)]
        for row in rows:
            row.update(updates)
        return rows[0]

    def load_customers(self, rows):
        attributes = ("first_name", "last_name", "gender", "birth_date", "phone_num")

        def is_valid(row):
            return all(row[name] for name in (*attributes, "customer_num")) and row[
                "gender"
            ] in ("MALE", "FEMALE")

        for row in _filter_accepted_file_rows(rows, is_valid):
            self.upsert(
                "shop_customer",
                {"customer_num": row["customer_num"]},
                _select_columns(row, *attributes),
            )

    def load_products(self, rows):
        columns = (
            "product_name",
            "item_num",
            "price",
            "category_name",
            "pet_type_name",
        )
        for row in _filter_accepted_file_rows(
            rows, lambda row: _all_non_null(row, *columns)
        ):
            self.upsert(
                "product",
                _select_columns(row, "item_num"),
                {"name": row["product_name"]} | _select_columns(row, *columns[2:]),
            )

    def load_purchases(self, rows):
        def is_valid(row):
            has_required = _all_non_null(
                row,
                "date",
                "quantity",
                "vend_price",
                "bank_account",
                "vend_bank_account",
            )
            return has_required and self.first("product", item_num=row["item_num"])

        for row in self._register_accounts(
            _filter_accepted_file_rows(rows, is_valid), "vend"
        ):
            key = {
                "purch_num": row["purch_num"],
                "product_id": self.first("product", item_num=row["item_num"])["id"],
            }
            self.upsert(
                "inventory_transaction",
                key,
                _select_columns(row, "quantity"),
                type="RECEIPT",
                created_date=row["date"],
            )
            transfer = {
                "from_bank_account": row["bank_account"],
                "to_bank_account": row["vend_bank_account"],
            }
            amount = {"amount": row["quantity"] * row["vend_price"]}
            self.upsert(
                "finance_transaction",
                key,
                amount,
                type="ISSUED",
                created_date=row["date"],
                **transfer,
            )

    def load_sales(self, rows):
        def is_valid(row):
            return (
                _all_non_null(row, "order_num", "quantity", "created_date")
                and (
                    row["status"] in ORDER_STATUSES[:2]
                    or row["status"] in ORDER_STATUSES
                    and _all_non_null(row, *_BILLING_COLUMNS)
                )
                and self.first("product", item_num=row["item_num"])
                and self.first("shop_customer", customer_num=row["customer_num"])
            )

        for row in self._register_accounts(
            _filter_accepted_file_rows(rows, is_valid), "customer"
        ):
            product_key = {
                "product_id": self.first("product", item_num=row["item_num"])["id"]
            }
            header = _select_columns(row, "created_date", "status", "customer_num")
            header["customer_id"] = self.first(
                "shop_customer", customer_num=row["customer_num"]
            )["id"]
            order = self.upsert(
                "sales_order", _select_columns(row, "order_num"), header
            )
            line_key = {"sales_id": order["id"]} | product_key
            self.upsert(
                "sales_line",
                line_key,
                _select_columns(row, "quantity"),
                order_num=row["order_num"],
            )
            posting_key = {"sales_num": row["order_num"]} | product_key
            stock_issue = {"quantity": -row["quantity"]}
            self.upsert(
                "inventory_transaction",
                posting_key,
                stock_issue,
                type="ISSUED",
                created_date=row["created_date"],
            )
            if row["status"] in ORDER_STATUSES[2:]:
                if order["invoice_id"] is None:
                    order.update(
                        invoice_id=self.fresh_id(), invoice_date=row["invoice_date"]
                    )
                order.update(
                    _select_columns(row, "customer_bank_account", "bank_account")
                )
                amount = {"amount": row["invoice_line_amount"]}
                self.upsert(
                    "invoice_line",
                    _select_columns(order, "invoice_id") | product_key,
                    amount,
                )
                self.upsert(
                    "finance_transaction",
                    posting_key,
                    amount,
                    **_build_payment(row, row["invoice_date"]),
                )

    def _register_accounts(self, rows, counterparty):
        rows_by_file = defaultdict(list)
        for row in rows:
            rows_by_file[row["file_name"]].append(row)
        for file_rows in rows_by_file.values():
            for prefix in (f"{counterparty}_", ""):
                for row in file_rows:
                    if _all_non_null(
                        row, f"{prefix}bank_account", f"{prefix}bank_name"
                    ):
                        key = {"account_num": row[f"{prefix}bank_account"]}
                        self.upsert(
                            "bank_accounts", key, {}, name=row[f"{prefix}bank_name"]
                        )
        return rows

    def apply_calls(self, calls, call_types) -> dict[int, bool]:
        """Apply deduplicated calls of the given types in id order and return whether each was accepted."""
        calls_by_id = {
            call["call_id"]: call for call in calls if call["call_type"] in call_types
        }
        accepted = {}
        for call_id, call in sorted(calls_by_id.items()):
            order = self.first("sales_order", order_num=call["order_num"])
            accepted[call_id] = bool(getattr(self, call["call_type"])(call, order))
        return accepted

    def create(self, call, order):
        customer = self.first("shop_customer", customer_num=call["customer_num"])
        if customer and call["order_num"] is not None and not order:
            header = {
                "created_date": call["called_at"],
                "customer_id": customer["id"],
                "status": "CREATED",
            }
            return self.insert(
                "sales_order",
                **header,
                **_select_columns(call, "order_num", "customer_num"),
            )
        return None

    def add_line(self, call, order):
        product_key = _select_columns(call, "product_id")
        if (
            not order
            or not self.first("product", id=call["product_id"])
            or call["quantity"] is None
        ):
            return None
        if self.first("sales_line", sales_id=order["id"], **product_key):
            return None
        self.insert(
            "sales_line",
            sales_id=order["id"],
            **product_key,
            **_select_columns(call, "quantity", "order_num"),
        )
        stock_issue = {
            "quantity": -call["quantity"],
            "created_date": call["called_at"],
            "sales_num": call["order_num"],
        }
        return self.insert(
            "inventory_transaction", type="ISSUED", **stock_issue, **product_key
        )

    def confirm(self, _, order):
        return _transition_order(order, "CREATED", "CONFIRMED")

    def deliver(self, _, order):
        return _transition_order(order, "INVOICED", "DELIVERED")

    def invoice(self, call, order):
        accounts = _select_columns(call, "customer_bank_account", "bank_account")
        if not order or order["invoice_id"] is not None or None in accounts.values():
            return False
        if not _transition_order(order, "CONFIRMED", "INVOICED"):
            return False
        order.update(
            accounts, invoice_id=self.fresh_id(), invoice_date=call["called_at"]
        )
        for line in self.find("sales_line", sales_id=order["id"]):
            for product in self.find("product", id=line["product_id"]):
                line_values = {
                    "amount": product["price"] * line["quantity"],
                    "product_id": product["id"],
                }
                self.insert(
                    "invoice_line", invoice_id=order["invoice_id"], **line_values
                )
                payment = _build_payment(call, call["called_at"])
                self.insert(
                    "finance_transaction",
                    sales_num=order["order_num"],
                    **line_values,
                    **payment,
                )
        return True


def assert_same_state(
    store, expected: ReferenceShop, original: dict[str, list[dict]]
) -> None:
    """Assert that the store and the reference shop contain the same rows.

    Existing ids must be preserved. Generated ids may differ, but must be unique, greater than the existing ids
    and referenced by the same rows.
    """
    actual = {
        name: [row.asDict() for row in store[name].collect()]
        for name in original
        if name in OPERATIONAL
    }
    for name, rows in actual.items():
        assert len({row["id"] for row in rows}) == len(rows), f"{name} repeats an id"
    actual_state = _normalise_generated_ids(actual, original)
    expected_state = _normalise_generated_ids(expected.tables, original)
    for name in actual:
        assert actual_state[name] == expected_state[name], name


def _normalise_generated_ids(tables, original):
    """Return each table as a multiset of rows that is independent of generated id values.

    Generated ids are replaced by a placeholder in `id` and by the referenced row's business key in foreign keys.
    """

    def build_id_mapping(table, column, key):
        max_existing_id = max(
            (row[column] or 0 for row in original.get(table, [])), default=0
        )
        return {
            row[column]: row.get(key, "fresh")
            for row in tables[table]
            if (row[column] or 0) > max_existing_id
        }

    foreign_key_mappings = {
        "customer_id": build_id_mapping("shop_customer", "id", "customer_num"),
        "product_id": build_id_mapping("product", "id", "item_num"),
        "sales_id": build_id_mapping("sales_order", "id", "order_num"),
        "invoice_id": build_id_mapping("sales_order", "invoice_id", "order_num"),
    }
    result = {}
    for name, rows in tables.items():
        mappings = foreign_key_mappings | {"id": build_id_mapping(name, "id", None)}
        result[name] = Counter(
            tuple(
                mappings.get(column, {}).get(row[column], row[column])
                for column in SCHEMAS[name].names
            )
            for row in rows
        )
    return result


def _filter_accepted_file_rows(rows, is_valid):
    rejected_files = {row["file_name"] for row in rows if not is_valid(row)}
    return sorted(
        (row for row in rows if row["file_name"] not in rejected_files),
        key=lambda row: row["seq"],
    )


def _build_payment(row, created_date):
    transfer = {
        "from_bank_account": row["customer_bank_account"],
        "to_bank_account": row["bank_account"],
    }
    return transfer | {"type": "RECEIPT", "created_date": created_date}


def _transition_order(order, from_status, to_status):
    can_transition = order is not None and order["status"] == from_status
    if can_transition:
        order["status"] = to_status
    return can_transition


def _select_columns(row, *columns):
    return {column: row[column] for column in columns}


def _all_non_null(row, *columns):
    return all(row[column] is not None for column in columns)
