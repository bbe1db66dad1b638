"""Declared schemas and business rules of the retail tables.

Every rule the tables are meant to obey is data here: keys, required columns,
unique columns, text lengths, value ranges, references and what a delete does
to the rows that reference it.  One generic implementation of each check
(``shopfloor.operators.integrity``) then serves every table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

ID = T.LongType()
MONEY = T.DecimalType(10, 2)
TEXT = T.StringType()
INT = T.IntegerType()
DATE = T.DateType()
TIMESTAMP = T.TimestampNTZType()
AUDIT_TIMESTAMP = T.TimestampType()


@dataclass(frozen=True)
class Reference:
    """A foreign key ``column`` pointing at ``parent.parent_column``.

    ``on_delete`` says what deleting the parent does to the child row:
    ``cascade`` removes it, ``set null`` empties the column, ``restrict``
    forbids the delete while the child row exists.
    """

    column: str
    parent: str
    parent_column: str
    on_delete: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    key: str | None = None
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    lengths: tuple[tuple[str, int], ...] = ()
    # (column, lowest allowed value); NULL always passes.
    minimums: tuple[tuple[str, int], ...] = ()
    references: tuple[Reference, ...] = ()
    # Date or time columns that take the load date when a batch omits them.
    defaults: tuple[str, ...] = field(default=())

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def first_column(self) -> str:
        return self.columns[0][0]

    def dtype(self, column: str) -> T.DataType:
        return dict(self.columns)[column]


SPECS: dict[str, TableSpec] = {
    "stores": TableSpec(
        "stores",
        (("store_id", ID), ("name", TEXT), ("location", TEXT), ("manager_id", ID)),
        key="store_id",
        required=("name", "location"),
        lengths=(("name", 255), ("location", 255)),
    ),
    "employees": TableSpec(
        "employees",
        (
            ("employee_id", ID),
            ("name", TEXT),
            ("role", TEXT),
            ("store_id", ID),
            ("salary", MONEY),
            ("manager_id", ID),
            ("hire_date", DATE),
        ),
        key="employee_id",
        required=("name", "role"),
        lengths=(("name", 255), ("role", 100)),
        minimums=(("salary", 0),),
        references=(
            Reference("store_id", "stores", "store_id", "set null"),
            Reference("manager_id", "employees", "employee_id", "set null"),
        ),
    ),
    "customers": TableSpec(
        "customers",
        (("customer_id", ID), ("name", TEXT), ("email", TEXT), ("phone", TEXT), ("city", TEXT)),
        key="customer_id",
        required=("name", "email", "phone", "city"),
        unique=("email", "phone"),
        lengths=(("name", 255), ("email", 255), ("phone", 20), ("city", 255)),
    ),
    "suppliers": TableSpec(
        "suppliers",
        (("supplier_id", ID), ("name", TEXT), ("contact_person", TEXT), ("phone", TEXT), ("city", TEXT)),
        key="supplier_id",
        required=("name", "contact_person", "phone", "city"),
        unique=("phone",),
        lengths=(("name", 255), ("contact_person", 255), ("phone", 20), ("city", 255)),
    ),
    "products": TableSpec(
        "products",
        (
            ("product_id", ID),
            ("name", TEXT),
            ("category", TEXT),
            ("price", MONEY),
            ("stock", INT),
            ("supplier_id", ID),
        ),
        key="product_id",
        required=("name", "category"),
        lengths=(("name", 255), ("category", 100)),
        minimums=(("price", 0), ("stock", 0)),
        references=(Reference("supplier_id", "suppliers", "supplier_id", "cascade"),),
    ),
    "store_orders": TableSpec(
        "store_orders",
        (
            ("order_id", ID),
            ("customer_id", ID),
            ("store_id", ID),
            ("order_date", DATE),
            ("total_amount", MONEY),
        ),
        key="order_id",
        required=("order_date",),
        minimums=(("total_amount", 0),),
        references=(
            Reference("customer_id", "customers", "customer_id", "cascade"),
            Reference("store_id", "stores", "store_id", "set null"),
        ),
        defaults=("order_date",),
    ),
    "order_items": TableSpec(
        "order_items",
        (
            ("order_item_id", ID),
            ("order_id", ID),
            ("product_id", ID),
            ("quantity", INT),
            ("price", MONEY),
        ),
        key="order_item_id",
        minimums=(("quantity", 1), ("price", 0)),
        references=(
            Reference("order_id", "store_orders", "order_id", "cascade"),
            Reference("product_id", "products", "product_id", "cascade"),
        ),
    ),
    "payments": TableSpec(
        "payments",
        (
            ("payment_id", ID),
            ("order_id", ID),
            ("amount", MONEY),
            ("payment_method", TEXT),
            ("payment_date", DATE),
        ),
        key="payment_id",
        required=("payment_method", "payment_date"),
        lengths=(("payment_method", 50),),
        minimums=(("amount", 0),),
        references=(Reference("order_id", "store_orders", "order_id", "cascade"),),
        defaults=("payment_date",),
    ),
    "shipments": TableSpec(
        "shipments",
        (("shipment_id", ID), ("product_id", ID), ("quantity", INT), ("shipment_date", DATE)),
        key="shipment_id",
        required=("quantity",),
        references=(Reference("product_id", "products", "product_id", "restrict"),),
        defaults=("shipment_date",),
    ),
    "monthly_sales": TableSpec(
        "monthly_sales",
        (("store_id", ID), ("month", TEXT), ("total_sales", MONEY)),
        references=(Reference("store_id", "stores", "store_id", "restrict"),),
    ),
    "employee_audit": TableSpec(
        "employee_audit",
        (
            ("audit_id", ID),
            ("employee_id", ID),
            ("name", TEXT),
            ("role", TEXT),
            ("store_id", ID),
            ("salary", MONEY),
            ("manager_id", ID),
            ("deleted_at", AUDIT_TIMESTAMP),
        ),
        key="audit_id",
        lengths=(("name", 255), ("role", 255)),
        defaults=("deleted_at",),
    ),
    "customer_requests": TableSpec(
        "customer_requests",
        (
            ("request_id", ID),
            ("action", TEXT),
            ("customer_id", ID),
            ("name", TEXT),
            ("email", TEXT),
            ("phone", TEXT),
            ("city", TEXT),
            ("requested_at", TIMESTAMP),
        ),
        key="request_id",
    ),
    "order_item_imports": TableSpec(
        "order_item_imports",
        (
            ("workbook", TEXT),
            ("sheet_row", INT),
            ("order_item_id", TEXT),
            ("order_id", TEXT),
            ("product_id", TEXT),
            ("quantity", TEXT),
            ("price", TEXT),
        ),
    ),
}

# The eleven tables of the retail database, in creation order.
RETAIL_TABLES = (
    "stores",
    "employees",
    "customers",
    "suppliers",
    "products",
    "store_orders",
    "order_items",
    "payments",
    "shipments",
    "monthly_sales",
    "employee_audit",
)

# Tables whose first column identifies a row.
KEYED_TABLES = (
    "stores",
    "employees",
    "customers",
    "suppliers",
    "products",
    "store_orders",
    "order_items",
    "payments",
    "shipments",
)

# Tables delivered by the source systems (the audit table is produced here).
SOURCE_TABLES = RETAIL_TABLES[:-1] + ("customer_requests", "order_item_imports")


def children_of(parent: str) -> list[tuple[str, Reference]]:
    """Every (child table, reference) pointing at ``parent``."""
    return [
        (spec.name, ref)
        for spec in SPECS.values()
        for ref in spec.references
        if ref.parent == parent
    ]
