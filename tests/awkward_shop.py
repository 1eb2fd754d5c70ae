"""Random shop data covering edge cases: nulls, hot keys, extreme ids, cycles, ties and rounding boundaries.

All values are synthetic, and the malformed totals and oversized strings are intentional. Only the
primary keys are guaranteed to be valid.
"""

import random
from datetime import datetime, timedelta

from tests.small_shop import (
    CATEGORY_TEXT,
    MEMBERSHIP,
    PRODUCT_DECIMAL,
    PRODUCT_INT,
    PRODUCT_TEXT,
    VARIANT,
)
from tests.support import make_records

EXTREME_IDS = [-(2**63), -65, -1, 0, 63, 64, 2**31, 2**53 + 1, 2**63 - 1]
NAMES = [
    *(
        "amber",
        "Amber",
        "Zinc",
        "zinc ",
        " zinc",
        "",
        " ",
        "\tx",
        "Ébène",
        "ébène",
        "木",
        "\uffee",
    ),
    *("\U0001f600" * 255, "y" * 256),
]
TOTAL_STRINGS = [
    *(
        "12.5000",
        "0.0000",
        "-0.00",
        "-.5",
        "-5abc",
        " -1.5 back",
        "\t\n\v7 \r",
        "5.",
        "+.5e1x",
        "1e",
        "1,200.00",
    ),
    *(
        "",
        "-",
        ".",
        "n/a",
        "$9.50",
        "--4",
        "NaN",
        "-Infinity",
        "5d",
        "٣",
        "\u00a0-3",
        "7\n",
        "7\u2028",
    ),
    *(
        "1e400",
        "-1e400",
        "0e99",
        "1e-400",
        "0.00005",
        "-0.00004",
        "9999999999999999.99994",
        "9999999999999999.99995",
    ),
]
AMOUNTS = [
    "0",
    "0.495",
    "-0.004",
    "-0.005",
    "19.99",
    "19.9901",
    "250",
    "9999999999.9949",
    "9999999999.995",
    "-7",
]
QUANTITIES = ["1", "2", "2.5", "-2.5", "0.4999", "0", "99999999.9999"]
COSTS = ["0", "0.0049", "4.125", "-4.125", "17", "99999999.9999"]
# The second and third values exercise a daylight-saving gap and overlap, respectively.
TIMESTAMPS = [
    "2023-12-31 23:59:59.999999",
    "2024-03-10 01:55:00",
    "2024-11-03 01:30:00",
    "2024-07-01",
    "2022-02-01",
]
DELAY_SECONDS = [0, 0, 0.5, 600, 900, 900.000001, 1800, 86400 * 3]


class _RandomDataGenerator(random.Random):
    def ids(self, count: int) -> list[int]:
        ids = [*EXTREME_IDS, *self.sample(range(100, 100 + 2 * count), count)]
        self.shuffle(ids)
        return ids

    def maybe(self, choices):
        return None if self.random() < 0.1 else self.choice(choices)

    def pointer(self, ids: list[int]) -> int:
        """Return a skewed foreign key: about a third reference the first id, and a few are orphaned."""
        return self.choices(
            [ids[0], self.choice(ids), self.randrange(90, 95)], [4, 7, 1]
        )[0]

    def loose_pointer(self, ids: list[int]) -> int | None:
        return self.maybe([self.pointer(ids)])

    def moment(self) -> datetime:
        return datetime.fromisoformat(self.choice(TIMESTAMPS)) + timedelta(
            seconds=self.choice(DELAY_SECONDS)
        )

    def times(self) -> dict:
        return {
            "created_at": self.maybe([self.moment()]),
            "updated_at": self.maybe([self.moment()]),
        }

    def place(self) -> dict:
        postcodes = ["0800", "800", "", "1" * 11, "2" * 21]
        return {
            "region": self.maybe(NAMES),
            "city": self.maybe(NAMES[:9]),
            "postcode": self.maybe(postcodes),
        }

    def list_of(self, make_element):
        return self.maybe(
            [[self.maybe([make_element()]) for _ in range(self.randrange(5))]]
        )


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    customer_ids = rng.ids(50)
    order_ids = rng.ids(240)
    product_ids = rng.ids(30)
    category_ids = rng.ids(30)
    return {
        **_generate_customer_tables(rng, customer_ids),
        **_generate_order_tables(rng, order_ids, customer_ids, product_ids),
        **_generate_catalogue_tables(rng, product_ids, category_ids),
    }


def _generate_customer_tables(
    rng: _RandomDataGenerator, customer_ids: list[int]
) -> dict:
    def make_address() -> dict:
        return {
            "entity_id": rng.maybe([*EXTREME_IDS, *range(150)]),
            **rng.place(),
            **rng.times(),
        }

    def make_customer(customer_id: int) -> dict:
        group_id = rng.maybe(range(16))
        return {
            "entity_id": customer_id,
            "group_id": group_id,
            "addresses": rng.list_of(make_address),
            **rng.times(),
        }

    def make_link(link_id: int) -> dict:
        subaccount_id = rng.choice([*customer_ids, 90])
        return {
            "entity_id": link_id,
            "customer_id": subaccount_id,
            "parent_customer_id": rng.pointer(customer_ids),
        }

    return {
        "customer_group": make_records(
            "customer_group_id customer_group_code", *enumerate(NAMES)
        ),
        "customer_entity": list(map(make_customer, customer_ids)),
        "customer_subaccount": list(map(make_link, rng.ids(45))),
    }


def _generate_order_tables(
    rng: _RandomDataGenerator,
    order_ids: list[int],
    customer_ids: list[int],
    product_ids: list[int],
) -> dict:
    def make_order(order_id: int) -> dict:
        return {
            "entity_id": order_id,
            "customer_id": rng.loose_pointer(customer_ids),
            "customer_group_id": rng.maybe(range(16)),
            "status": rng.maybe(
                [
                    "pending",
                    "pending",
                    "complete",
                    "Complete",
                    "canceled",
                    " Canceled ",
                    "s" * 33,
                ]
            ),
            "total_qty_ordered": rng.maybe(QUANTITIES),
            "subtotal": rng.maybe([*AMOUNTS, *["250"] * 6]),
            "shipping_amount": rng.maybe(AMOUNTS),
            "shipping_tax_amount": rng.maybe(AMOUNTS[:4]),
            "discount_amount": rng.maybe(AMOUNTS),
            "coupon_code": rng.maybe(NAMES),
            "grand_total": rng.maybe(TOTAL_STRINGS),
            "shipping_address_id": rng.maybe(EXTREME_IDS),
            **rng.times(),
        }

    def make_address(address_id: int) -> dict:
        return {
            "entity_id": address_id,
            "parent_id": rng.maybe([*order_ids, *[order_ids[1]] * 25, 90, 91]),
            "customer_address_id": rng.maybe(EXTREME_IDS),
            "country_id": rng.maybe(["XA", "XB", "X" * 10, "X" * 11]),
            "address_type": rng.maybe(
                ["shipping", "shipping", "SHIPPING", "shipping ", "billing"]
            ),
            **rng.place(),
        }

    def make_order_item(item_id: int) -> dict:
        return {
            "item_id": item_id,
            "order_id": rng.pointer(order_ids[:120]),
            "parent_item_id": rng.choice([None, None, None, 7]),
            "product_id": rng.loose_pointer(product_ids[:-4]),
            "sku": rng.maybe(NAMES),
            "name": rng.maybe(NAMES),
            "qty_ordered": rng.maybe(QUANTITIES),
            "base_cost": rng.maybe(COSTS),
        }

    changes = [
        {
            "change_id": change_id,
            "operation": rng.choice(["insert", "update", "update", "delete", "DELETE"]),
            "changed_at": rng.moment(),
            **make_order(rng.pointer(order_ids[:60])),
        }
        for change_id in rng.ids(200)
    ]
    return {
        "sales_order": list(map(make_order, order_ids)),
        "sales_order_address": list(map(make_address, rng.ids(400))),
        "sales_order_item": list(map(make_order_item, rng.ids(900))),
        "sales_order_change": changes + rng.sample(changes, 40),
    }


def _generate_catalogue_tables(
    rng: _RandomDataGenerator, product_ids: list[int], category_ids: list[int]
) -> dict:
    def make_category(index: int, category_id: int) -> dict:
        parent_id = rng.choices(
            [category_ids[index - 1], rng.loose_pointer(category_ids), category_id],
            [20, 12, 1],
        )[0]
        path = rng.maybe([str(category_id), f"{parent_id}/{category_id}", "1/" * 128])
        counts = {"level": rng.maybe(range(3)), "children_count": rng.maybe(range(3))}
        return {
            "entity_id": category_id,
            "parent_id": parent_id,
            "path": path,
            **counts,
        }

    def make_value(
        value_id: int, table: str, entity_ids: list[int], attribute_ids: list[int]
    ) -> dict:
        return {
            "value_id": value_id,
            "source_table": table,
            "attribute_id": rng.choice([*attribute_ids, *attribute_ids, 999]),
            "store_id": 5 if table == "other" else rng.choice([0, 0, 1, 2**40]),
            "entity_id": rng.pointer(entity_ids),
            "value_varchar": rng.maybe(NAMES),
            "value_decimal": rng.maybe(AMOUNTS),
            "value_int": rng.maybe([1, 2, 3, -(2**31), 2**31 - 1, 2**31]),
        }

    def make_link(link_id: int, table: str) -> dict:
        parent_keys = {
            "parent_id": rng.loose_pointer(product_ids),
            "category_id": rng.loose_pointer(category_ids),
        }
        product_fields = {
            "product_id": rng.pointer(product_ids[::-1]),
            "position": rng.maybe(range(3)),
        }
        return {
            "link_id": link_id,
            "source_table": table,
            **parent_keys,
            **product_fields,
        }

    def make_label() -> dict:
        return {
            "value_id": rng.maybe(range(40)),
            "store_id": rng.maybe([0, 0, 1]),
            "value": rng.maybe(NAMES),
        }

    def make_option() -> dict:
        return {
            "option_id": rng.maybe([1, 2, 3]),
            "sort_order": rng.maybe([0, 1]),
            "labels": rng.list_of(make_label),
        }

    value_tables = [
        (PRODUCT_TEXT, product_ids, [70, 42]),
        (PRODUCT_DECIMAL, product_ids, [74, 74, 78, 79, 189]),
        (PRODUCT_INT, product_ids, [174]),
        (CATEGORY_TEXT, category_ids, [42, 70]),
        ("other", product_ids, [70, 74]),
    ]
    return {
        "catalog_product_entity": [
            {
                "entity_id": product_id,
                "type_id": rng.maybe(["simple", "Simple", "t" * 51]),
                "sku": rng.maybe(NAMES),
            }
            for product_id in product_ids
        ],
        "catalog_category_entity": [
            make_category(*entry) for entry in enumerate(category_ids)
        ],
        "catalog_entity_value": [
            make_value(value_id, *table)
            for table in value_tables
            for value_id in rng.ids(150)
        ],
        "catalog_product_link": [
            make_link(link_id, table)
            for table, count in ((VARIANT, 25), (MEMBERSHIP, 120), ("other", 5))
            for link_id in rng.ids(count)
        ],
        "eav_attribute": [
            {
                "attribute_id": attribute_id,
                "entity_type_id": 3 if attribute_id == 42 else 4,
                "attribute_code": rng.maybe(NAMES),
                "options": (
                    [make_option() for _ in range(6)]
                    if attribute_id == 174
                    else rng.list_of(make_option)
                ),
            }
            for attribute_id in (42, 70, 74, 78, 79, 90, 141, 174, 189)
        ],
    }
