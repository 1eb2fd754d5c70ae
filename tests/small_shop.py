"""A shop dataset small enough to compute expected results by hand. It satisfies all enforced constraints."""

from tests.support import make_records

PRODUCT_TEXT = "catalog_product_entity_varchar"
CATEGORY_TEXT = "catalog_category_entity_varchar"
PRODUCT_DECIMAL = "catalog_product_entity_decimal"
PRODUCT_INT = "catalog_product_entity_int"
VARIANT = "catalog_product_super_link"
MEMBERSHIP = "catalog_category_product"

# Synthetic sentinel used in every PII column, so tests can search for leaks.
PII_PLACEHOLDER = "made-up-personal-detail"


def _with_defaults(rows: list[dict], **defaults) -> list[dict]:
    return [defaults | row for row in rows]


def values(source_table: str, value_column: str, *rows: tuple) -> list[dict]:
    return _with_defaults(
        make_records(f"value_id attribute_id store_id entity_id {value_column}", *rows),
        source_table=source_table,
    )


SMALL_SHOP = {
    "customer_group": make_records(
        "customer_group_id customer_group_code", (1, " Retail "), (2, "Wholesale")
    ),
    "customer_entity": _with_defaults(
        make_records(
            "entity_id group_id addresses",
            (
                10,
                1,
                [
                    {
                        "entity_id": 1,
                        "city": "Alder",
                        "postcode": "0800",
                        "street": PII_PLACEHOLDER,
                    },
                    None,
                ],
            ),
            (20, 2, []),
            (30, 2, None),
            (40, 9, None),
        ),
        firstname=PII_PLACEHOLDER,
        lastname=PII_PLACEHOLDER,
        email=PII_PLACEHOLDER,
    ),
    "customer_subaccount": make_records(
        "entity_id customer_id parent_customer_id", (1, 20, 10), (2, 30, 20)
    ),
    "sales_order": _with_defaults(
        make_records(
            "entity_id customer_id subtotal grand_total",
            (100, 10, "50.00", "55.0000"),
            (101, None, "20.00", "20.0000"),
            (102, 20, "10.00", "-0.5000"),
            (103, 40, None, "5.0000"),
            (104, 30, "0.00", "abc"),
            (105, 10, "5.00", None),
        ),
        status="pending",
        created_at="2024-03-10 02:30:00",
        customer_note=PII_PLACEHOLDER,
    ),
    "sales_order_address": _with_defaults(
        make_records(
            "entity_id parent_id postcode address_type",
            (1, 100, "2000", "shipping"),
            (2, 100, "3000", "billing"),
            (3, 101, "0800", "Shipping"),
            (4, 102, "4000", "billing"),
            (5, 103, None, "shipping"),
            (6, 104, "5000", "shipping"),
            (7, 105, "6000", "shipping"),
        ),
        street=PII_PLACEHOLDER,
    ),
    "sales_order_item": make_records(
        "item_id order_id product_id qty_ordered base_cost",
        (1, 100, 7, "2.5", "6.00"),
        (2, 100, 999, "1", None),
        (3, 101, None, "1", "0.00"),
    ),
    "catalog_product_entity": make_records(
        "entity_id type_id sku",
        (5, "configurable", "MUG"),
        (7, "simple", "MUG-L"),
        (9, "simple", "PEN"),
    ),
    "catalog_category_entity": make_records(
        "entity_id parent_id path level",
        (1, 0, "1", 0),
        (4, 1, "1/4", 1),
        (8, 4, "1/4/8", 2),
    ),
    "catalog_entity_value": [
        *values(
            PRODUCT_TEXT, "value_varchar", (1, 70, 0, 5, "Mug"), (2, 70, 0, 7, "Mug L")
        ),
        *values(
            PRODUCT_TEXT, "value_varchar", (3, 70, 1, 7, "Zed"), (4, 70, 1, 9, "Pen")
        ),
        *values(
            PRODUCT_DECIMAL,
            "value_decimal",
            (1, 74, 1, 7, "12.00"),
            (2, 74, 0, 7, "10.00"),
        ),
        *values(
            PRODUCT_DECIMAL,
            "value_decimal",
            (3, 78, 0, 7, "6.005"),
            (4, 79, 0, 7, "0.125"),
        ),
        *values(PRODUCT_DECIMAL, "value_decimal", (5, 189, 0, 9, "4.50")),
        *values(PRODUCT_INT, "value_int", (1, 174, 0, 7, 3), (2, 94, 0, 7, 1000)),
        *values(
            CATEGORY_TEXT, "value_varchar", (1, 42, 0, 1, "Root"), (4, 43, 0, 8, "x")
        ),
        *values(
            CATEGORY_TEXT,
            "value_varchar",
            (2, 42, 0, 4, "apple"),
            (3, 42, 1, 4, "Zebra"),
        ),
    ],
    "catalog_product_link": [
        *make_records("link_id source_table product_id parent_id", (1, VARIANT, 7, 5)),
        *make_records(
            "link_id source_table product_id category_id position",
            (1, MEMBERSHIP, 7, 4, 0),
            (2, MEMBERSHIP, 7, 8, 1),
            (3, MEMBERSHIP, 9, 8, 2),
        ),
    ],
    "eav_attribute": [
        *({"attribute_id": attribute, "entity_type_id": 3} for attribute in (42, 43)),
        *(
            {"attribute_id": attribute, "entity_type_id": 4}
            for attribute in (70, 74, 78, 79, 94, 174, 189)
        ),
    ],
}
