"""The eight stored shop tables and the raw exports they are loaded from.

Keys are 64-bit; money is DECIMAL(10,2); both timestamps are zoneless. Text
columns are VARCHAR(255): a longer value is rejected when the row is typed.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

VARCHAR_LIMIT = 255
MONEY = T.DecimalType(10, 2)


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    primary_key: str
    foreign_keys: tuple[ForeignKey, ...] = ()
    varchar_columns: tuple[str, ...] = field(default=())
    #: Whether the stored table grows by batches and is kept in buckets by its key.
    bucketed: bool = False

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


COUNTRIES = TableSpec(
    "countries",
    _struct(("country_code", T.LongType()), ("name", T.StringType()), ("population", T.IntegerType())),
    "country_code",
    varchar_columns=("name",),
)
CATEGORIES = TableSpec(
    "categories",
    _struct(("category_id", T.LongType()), ("slug", T.StringType()), ("name", T.StringType())),
    "category_id",
    varchar_columns=("slug", "name"),
)
SHIPPING_REGIONS = TableSpec(
    "shipping_regions",
    _struct(("shipping_regions_id", T.LongType()), ("region", T.StringType()),
            ("shipping_zone", T.StringType()), ("estimated_days", T.IntegerType()),
            ("country_code", T.LongType())),
    "shipping_regions_id",
    (ForeignKey("country_code", "countries", "country_code"),),
    varchar_columns=("region", "shipping_zone"),
)
USERS = TableSpec(
    "users",
    _struct(("user_id", T.LongType()), ("name", T.StringType()), ("email", T.StringType()),
            ("created_at", T.TimestampNTZType()), ("country_code", T.LongType())),
    "user_id",
    (ForeignKey("country_code", "countries", "country_code"),),
    varchar_columns=("name", "email"),
    bucketed=True,
)
PRODUCTS = TableSpec(
    "products",
    _struct(("product_id", T.LongType()), ("name", T.StringType()), ("price", MONEY),
            ("category_id", T.LongType())),
    "product_id",
    (ForeignKey("category_id", "categories", "category_id"),),
    varchar_columns=("name",),
)
PRODUCT_DETAILS = TableSpec(
    "product_details",
    _struct(("product_details_id", T.LongType()), ("product_id", T.LongType()),
            ("stock", T.IntegerType()), ("rating", T.IntegerType()), ("weight", T.IntegerType())),
    "product_details_id",
    (ForeignKey("product_id", "products", "product_id"),),
)
ORDERS = TableSpec(
    "orders",
    _struct(("order_id", T.LongType()), ("created_at", T.TimestampNTZType()),
            ("total_amount", MONEY), ("user_id", T.LongType())),
    "order_id",
    (ForeignKey("user_id", "users", "user_id"),),
    bucketed=True,
)
ORDER_ITEMS = TableSpec(
    "order_items",
    _struct(("order_items_id", T.LongType()), ("quantity", T.IntegerType()),
            ("unit_price", MONEY), ("order_id", T.LongType()), ("product_id", T.LongType())),
    "order_items_id",
    (ForeignKey("order_id", "orders", "order_id"), ForeignKey("product_id", "products", "product_id")),
    bucketed=True,
)

# Parents before children: the order in which a load appends the tables.
LOAD_ORDER: tuple[TableSpec, ...] = (
    COUNTRIES, CATEGORIES, SHIPPING_REGIONS, USERS, PRODUCTS, PRODUCT_DETAILS, ORDERS, ORDER_ITEMS,
)
SPECS = {spec.name: spec for spec in LOAD_ORDER}

# Raw exports as they land, one folder or file per export.
RAW_EXPORTS = (
    "shop_countries", "shop_categories", "category_payload", "shop_shipping_regions",
    "shop_users", "shop_products", "shop_product_details", "shop_orders", "shop_order_items",
)

# Raw exports that arrive continuously; streaming reads need their schema up front.
RAW_ORDERS = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("order_date", T.StringType()),
    T.StructField("total_amount", MONEY), T.StructField("user_id", T.LongType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])
RAW_ORDER_ITEMS = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", MONEY), T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
])
RAW_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()), T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()), T.StructField("props", T.StringType()),
])
