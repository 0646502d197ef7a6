"""Synthetic input tables full of edge cases that still satisfy their key constraints.

Values are drawn from small pools, so ties, duplicates and nulls are common. The data is skewed: a
third of the order lines are duplicates of one line, and most header changes target one order.
"""

from datetime import UTC, datetime, timedelta

MAX_ID = 2**63 - 1

ORDER_IDS = [-MAX_ID, *range(-3, 400), MAX_ID]
CUSTOMER_IDS = [-1, 0, 1, 2, 3, 4, 5, 6, 7, 2**40]
EMPLOYEE_IDS = list(range(-1, 40))
PRODUCT_IDS = [-5, *range(90)]
# Year boundaries, a leap day, times in DST gaps and overlaps, and two sentinel dates.
ORDER_DATES = [
    None,
    datetime(1900, 1, 1),
    datetime(2021, 12, 31, 23, 59, 59, 999999),
    datetime(2022, 1, 1),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 11, 5, 1, 30),
    datetime(2023, 12, 31, 23, 59, 59, 999999),
    datetime(2024, 1, 1),
    datetime(2024, 2, 29, 12),
    datetime(2024, 12, 1),
    datetime(2025, 2, 1),
    datetime(2025, 9, 30, 23, 59, 59, 999999),
    datetime(2025, 10, 1),
    datetime(2025, 12, 31, 23),
    datetime(2026, 1, 1),
    datetime(9999, 12, 31),
]
NAMES = [
    None,
    "",
    " ",
    "\t",
    "Ann",
    "ANN",
    "Ann ",
    "Zoë",
    "Zoë",
    'a,"b"\n',
    "뉘😀" * 200,
]
PHONES = [
    None,
    "",
    "000.1234.5678",
    "+99 (0) 1-2",
    "none",
    "000.٤٣٩.７",
    "𝟘𝟙.2",
    "²½",
    "***_*",
]
QUANTITIES = [None, 0, 1, 1, 2, -1, 0.25, 40]
PRICES = [None, 0, 2.5, 2.5, 10, 0.01]
ERROR_IDS = [
    None,
    None,
    None,
    "ERROR_010",
    "ERROR_020",
    "ERROR_030",
    "ERROR_040",
    "error_010",
    "",
]
STAGES = ["total", "s3", "dw", "dm"]
EVENT_TYPES = [
    *(
        f"{stage}_{boundary}"
        for stage in STAGES
        for boundary in ("start", "end")
        for _ in range(4)
    ),
    *(
        "extract_error",
        "landing_error",
        "dw_error",
        "dm_error",
        "DM_ERROR",
        "total_end ",
        "ping",
    ),
]
DURATIONS = [
    timedelta(0),
    timedelta(microseconds=1),
    timedelta(seconds=1.5),
    timedelta(hours=1),
    timedelta(hours=15),
    timedelta(days=1),
    timedelta(days=2, hours=3),
]
METADATA = [
    None,
    "",
    "null",
    "[1]",
    "{}",
    '{"a": 1',
    '{"a": 1} trailing',
    '{"a": 1, "a": "last"}',
    '{"a": null, "A": [], "a ": {"inner": 1, "inner": 2}, "": true}',
    ' {"\\u0061": "7", "b.c": 1e400, "d": -0.5, "e": 123456789012345678901234567890123456789012} ',
]


def _generate_next_extracts(rng, tables):
    """Generate the next dimension extracts, with unchanged, updated and deleted rows.

    Each extract also gains one new row whose ID is already referenced by another table.
    """
    regenerated = _generate_dimensions(rng)
    new_rows = {
        "employees": (404, None, "New", "1.2", None, None),
        "products": (404, "New", None, 2),
        "product_categories": (99, "New"),
    }
    return {
        f"{name}_next": [
            *map(rng.choice, zip(tables[name], regenerated[name])),
            new_row,
        ][1:]
        for name, new_row in new_rows.items()
    }


def _generate_dimensions(rng):
    choice = rng.choice

    def make_customers():
        return [
            (id_, choice(NAMES), choice([None, 5]))
            for id_ in rng.sample(CUSTOMER_IDS, 8)
        ]

    # A reporting chain of 17 leading into a cycle of 3, plus a self-reference. The rest are random.
    managers = {id_: id_ + 1 for id_ in range(19)} | {19: 17, 20: 20}
    return {
        "customers": make_customers(),
        "customers_next": make_customers(),
        "employees": [
            (id_, choice(NAMES), choice(NAMES), choice(PHONES), choice(NAMES))
            + (managers.get(id_, choice([None, 999, *EMPLOYEE_IDS[15:]])),)
            for id_ in EMPLOYEE_IDS
        ],
        "products": [
            (
                id_,
                choice(NAMES),
                choice(NAMES),
                1 if id_ == 1 else choice([None, 0, 1, 1, 2, 2, 3, 99]),
            )
            for id_ in PRODUCT_IDS
        ],
        "product_categories": [
            (0, None),
            (1, "Tools"),
            (2, "Tools"),
            (3, "tools "),
            (4, "Unused"),
        ],
    }


def _generate_orders(rng):
    choice = rng.choice

    def make_header(order_id):
        customer_id = choice([None, 404, 1, 1, *CUSTOMER_IDS])
        return (
            order_id,
            customer_id,
            choice([None, 0, 404, 1, 5, 18, 20, 30]),
            choice(ORDER_DATES),
        )

    def make_line(order_id):
        product_id = choice([None, 404, 1, 2, choice(PRODUCT_IDS), choice(PRODUCT_IDS)])
        return (
            order_id,
            choice([1, 2, 3]),
            product_id,
            choice(QUANTITIES),
            choice(PRICES),
        )

    def make_change_feed(rows):
        changes = [
            (
                index * 7 - 50,
                choice(["I", "U", "U", "D", "d"]),
                _random_timestamp(rng),
                *row,
            )
            for index, row in enumerate(rng.sample(rows, len(rows)))
        ]
        return _shuffle_with_duplicates(rng, changes)

    hot_header = (1, 1, 1, datetime(2025, 10, 1))
    headers = [make_header(id_) for id_ in rng.sample(ORDER_IDS, 350) if id_ != 1] + [
        hot_header
    ]
    lines = [make_line(choice(ORDER_IDS[::2])) for _ in range(4000)] + [
        (1, 9, 1, 1, 2.5)
    ] * 2500
    lines += [
        (id_, 4, product_id, 1, 1)
        for id_ in (2, 3, 4, 5)
        for product_id in PRODUCT_IDS[id_:]
    ]
    lines += [(6, 5, 1, 999999.99, 9999999999.99)]
    hot_changes = [(7, choice([None, 1]), None, None) for _ in range(2500)]
    return {
        "order_headers": headers,
        "order_items": _shuffle_with_duplicates(rng, lines),
        "order_header_changes": make_change_feed(
            [make_header(choice(ORDER_IDS[::3])) for _ in range(500)] + hot_changes
        ),
        "order_item_changes": make_change_feed(
            [make_line(choice(ORDER_IDS[::5])) for _ in range(500)]
        ),
    }


def _generate_collections(rng):
    choice = rng.choice

    def make_uuid():
        canonical = f"{rng.randrange(60):08x}-abcd-4000-8000-00000000000f"
        edge_cases = [
            canonical.upper(),
            None,
            canonical[:-1],
            canonical + "\n",
            canonical.replace("-", ""),
        ]
        return choice([canonical] * 6 + edge_cases)

    entries = [
        (id_, make_uuid(), choice([*NAMES, *map(str, range(50))]), choice(METADATA))
        for id_ in rng.sample(range(-100, 1000), 400)
    ]
    return {"collection_entries": entries}


def _random_timestamp(rng, days=20):
    day = datetime(2025, 3, 5, tzinfo=UTC) + timedelta(days=rng.randrange(days))
    return day + rng.choice(DURATIONS)


def _shuffle_with_duplicates(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 10)
    rng.shuffle(rows)
    return rows
