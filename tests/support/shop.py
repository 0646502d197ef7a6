"""A shop dataset small enough to verify by hand. All names and numbers are synthetic."""

from datetime import UTC, datetime
from decimal import Decimal

SHOP = {
    "order_headers": [
        (1, 10, 100, datetime(2016, 11, 17)),
        (2, 10, None, datetime(2016, 11, 30, 23, 59, 59, 999999)),
        (3, 99, 77, datetime(2016, 12, 1)),
        (4, 11, 100, datetime(2017, 1, 2)),
        (5, 11, 101, datetime(2017, 1, 3)),
        (6, 11, 101, None),
    ],
    "order_items": [
        (1, 3, 500, 1, 4.25),
        (1, 1, 500, 2, 3.5),
        (1, 2, 500, None, 9),
        (2, 1, 500, 1, 10),
        (3, 1, 501, 3, 2),
        (4, 1, 502, 1, 1),
        (4, 2, 503, 1, 1),
        (4, 3, 999, 1, 1),
        (6, 1, 500, 1, 6),
        (7, 1, 501, 5, 1.1),
    ],
    "customers": [(10, "Acme", 500), (11, "Beta", None)],
    "employees": [
        (100, "Ann", "Lee", "000.1234.5678", "Sales Rep", 101),
        (101, None, "Park", "+99 10-1", "Lead", None),
        (102, None, None, None, None, None),
    ],
    "products": [
        (500, "bolt", "steel", 1),
        (501, "nut", "brass", 2),
        (502, "loose", "without a category", None),
        (503, "stray", "of an unknown category", 9),
    ],
    "product_categories": [(1, "Fixings"), (2, "Nuts"), (3, "Unused")],
}

_ANN = (100, "Ann Lee", "***_****_****", "Sales Rep")
_UNKNOWN_SALESMAN = (0, None, None, None)
_BOLT = (500, "bolt", "steel", 1, "Fixings")
_NUT = (501, "nut", "brass", 2, "Nuts")

SHOP_MART = [
    (10, "Acme", *_ANN, "201611", *_BOLT, 2, 3.5, 7, 0, 7, 0),
    (10, "Acme", *_ANN, "201611", *_BOLT, None, 9, None, 7, 7, None),
    (10, "Acme", *_ANN, "201611", *_BOLT, 1, 4.25, 4.25, 0, 11.25, 7),
    (10, "Acme", *_UNKNOWN_SALESMAN, "201611", *_BOLT, 1, 10, 10, 0, 10, 0),
    (99, None, 77, None, None, None, "201612", *_NUT, 3, 2, 6, 0, 6, 0),
    (11, "Beta", 101, "Park", "+** **-*", "Lead", None, *_BOLT, 1, 6, 6, 0, 6, 0),
    (None, None, *_UNKNOWN_SALESMAN, None, *_NUT, 5, Decimal("1.1"), 5.5, 0, 5.5, 0),
]


def make_change(change_id, change_type, *row):
    """Build a change feed record."""
    return (change_id, change_type, datetime(2026, 1, 1, tzinfo=UTC), *row)
