"""The line-level sales mart ``dm_sales``."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymart.functions.months import month_text_of_date
from tallymart.functions.numbers import as_amount, line_amount, null_to_zero
from tallymart.functions.people import full_name, mask_phone
from tallymart.marts.lines import NO_SALESMAN, attach_headers, fill_missing_salesman
from tallymart.operators.hot_groups import HotGroups
from tallymart.operators.lookups import (
    lookup_join,
    lookup_join_after_step,
    lookup_join_null_safe,
)
from tallymart.operators.ordered import Lag, RunningSum, scan_groups
from tallymart.sizing import fits_broadcast
from tallymart.sources.partitioning import ByMonth
from tallymart.sources.schemas import HEADER_VALUES
from tallymart.sources.scratch import materialize
from tallymart.sources.tables import Tables

SALES_MART = "dm_sales"
# In the mart, order_date holds the month as yyyyMM.
SALES_MART_PARTITIONING = ByMonth("order_date")
MART_GROUP_KEY = ("product_id", "customer_id", "salesman_id", "order_date")
# Base measures of an order line; all other non-key mart columns are derived.
MART_FACTS = ("quantity", "unit_price")
LINE_SORT_COLUMNS = ("order_id", "item_id", *MART_FACTS)
_PEOPLE_ID_COLUMNS = ("customer_id", "salesman_id")
# Join keys for the customer and salesman lookups.
_PEOPLE_JOIN_KEYS = (["customer_id"], ["salesman_id"], _PEOPLE_ID_COLUMNS)
# Temporary columns: a null-safe (customer, salesman) key, and a line's row number in its group.
_PAIR, _PLACE = "_pair", "_place"
# Dimension tables keyed by join column name.
_DimensionsByKey = Mapping[str, DataFrame]

# Output columns other than the amounts, in the mart's column order.
SALES_COLUMNS = (
    "customer_id",
    "customer_name",
    "salesman_id",
    "salesman_name",
    "phone",
    "job_title",
    "order_date",
    "product_id",
    "product_name",
    "description",
    "category_id",
    "category_name",
    "quantity",
    "unit_price",
)


def mask_employees(employees: DataFrame) -> DataFrame:
    """Return the analyst-facing view of employees, with a full name and masked phone number."""
    return employees.select(
        "employee_id",
        full_name("first_name", "last_name").alias("full_name"),
        mask_phone("phone").alias("phone"),
        "job_title",
    )


def salesmen(tables: Tables) -> DataFrame:
    """Return the masked employees with columns renamed to match the mart schema."""
    return mask_employees(tables["employees"]).withColumnsRenamed(
        {"employee_id": "salesman_id", "full_name": "salesman_name"}
    )


def categorised_products(tables: Tables) -> DataFrame:
    """Return the mart's product and category columns for products with a known category."""
    products = tables["products"].select(
        "product_id", "product_name", "description", "category_id"
    )
    categories = tables["product_categories"].select("category_id", "category_name")
    return lookup_join(products, categories, "category_id", "inner")


def build_traceable_sales(lines: DataFrame, tables: Tables) -> DataFrame:
    """Build mart rows that retain the order id, line number and exact date.

    Customers and salesmen are joined once per order to avoid a shuffle of the lines. If the product
    join requires a shuffle, broadcastable dimensions are joined after it instead.
    """
    headers = fill_missing_salesman(tables["order_headers"])
    dims = _get_people_dimensions(tables)
    products = _materialize_product_dimension(tables)
    line_dims, order_dims = (
        ({}, dims) if fits_broadcast(products) else _split_broadcastable(dims)
    )
    enriched_headers = _join_people(
        headers, order_dims, HotGroups(headers, *_PEOPLE_JOIN_KEYS)
    )
    hot = HotGroups(lines, ["order_id"], ["product_id"])
    sales = attach_headers(lines, enriched_headers, hot)
    if "salesman_id" in order_dims:
        # Lines without a header default to NO_SALESMAN, which may also be a real employee id.
        default = salesmen(tables).where(F.col("salesman_id") == NO_SALESMAN)
        attrs = default.drop("salesman_id").columns
        fallback = F.when(
            F.col("salesman_id").isNull(), default.select(F.struct(attrs)).scalar()
        )
        sales = sales.withColumns(
            {name: F.coalesce(name, fallback[name]) for name in attrs}
        )
    with_products = lookup_join(
        fill_missing_salesman(sales), products, "product_id", "inner", hot
    )
    enriched = _join_people(with_products, line_dims, hot)
    return enriched.select("order_id", "item_id", *SALES_COLUMNS)


def with_mart_group_key(order_rows: DataFrame) -> DataFrame:
    """Prepare the mart's group key: fill null salesman ids and convert order dates to months."""
    return fill_missing_salesman(order_rows).withColumn(
        "order_date", month_text_of_date("order_date")
    )


def build_sales_mart(
    order_rows: DataFrame, tables: Tables, by_month: bool = False
) -> DataFrame:
    """Build the 18-column mart from stored order lines that already include header columns."""
    return build_mart_rows_for_groups(with_mart_group_key(order_rows), tables, by_month)


def build_mart_rows_for_groups(
    grouped_rows: DataFrame, tables: Tables, by_month: bool = False
) -> DataFrame:
    """Build mart rows for complete groups of stored rows from :func:`with_mart_group_key`.

    Within each (product, customer, salesman, month) group, every line gets its own amount, the
    previous line's amount, and the inclusive and exclusive running totals. A fixed sort order
    makes the result deterministic; sort columns missing from the source are skipped.

    With ``by_month``, the rows also include their partition column. They are sorted by it before
    the long string columns are joined, so writing them needs no further shuffle or sort.
    """
    input_columns = {column.lower() for column in grouped_rows.columns}
    sort_columns = [column for column in LINE_SORT_COLUMNS if column in input_columns]
    partitioning = SALES_MART_PARTITIONING
    partition_columns = {partitioning.name: partitioning.label()} if by_month else {}
    # Keep order-level columns adjacent so that they compress well in a shuffle.
    facts = grouped_rows.where(F.col("product_id").isNotNull()).select(
        *HEADER_VALUES, *sort_columns, "product_id", line_amount().alias("amount")
    )
    hot = HotGroups(
        _with_pair_key(facts),
        MART_GROUP_KEY,
        ["product_id"],
        [_PAIR],
        *_PEOPLE_JOIN_KEYS,
    )
    has_hot_group = hot.condition(MART_GROUP_KEY) is not None
    products, (small_dims, large_dims) = _materialize_product_dimension(
        tables
    ), _split_broadcastable(_get_people_dimensions(tables))

    # All lines in a group share a product, so the category filter can run after the window step.
    def add_measures(lines: DataFrame, layout: Sequence[str] = ()) -> DataFrame:
        measures = {"before": Lag("amount"), "so_far": RunningSum("amount")}
        df = lines.withColumns({"amount": line_amount(), **partition_columns})
        if by_month and fits_broadcast(products) and not has_hot_group:
            # Only the window needs this shuffle, and range partitioning yields few files per month.
            df = df.repartitionByRange(*partition_columns, *MART_GROUP_KEY)
        sort_by = [_PLACE] if _PLACE in lines.columns else sort_columns
        return scan_groups(
            df, MART_GROUP_KEY, sort_by, measures, hot, [*partition_columns, *layout]
        )

    if fits_broadcast(products) or has_hot_group:
        with_people = _join_people(add_measures(facts), large_dims, hot)
        with_products = lookup_join(with_people, products, "product_id", "inner", hot)
    else:
        with_people = (
            _repartition_and_join_people(facts, sort_columns, large_dims, hot)
            if large_dims
            else facts
        )
        with_products = lookup_join_after_step(
            add_measures, MART_GROUP_KEY, with_people, products, "product_id", hot
        )
    return _join_people(with_products, small_dims, hot).select(
        *SALES_COLUMNS,
        as_amount("amount").alias("curr_mm_amount"),
        as_amount(null_to_zero("before")).alias("prev_mm_amount"),
        as_amount("so_far").alias("curr_mm_accm_amount"),
        as_amount(F.col("so_far") - F.col("amount")).alias("prev_mm_accm_amount"),
        *partition_columns,
    )


def _get_people_dimensions(tables: Tables) -> _DimensionsByKey:
    """Return the customer and salesman dimensions, keyed by join column."""
    customers = tables["customers"].select(
        "customer_id", F.col("name").alias("customer_name")
    )
    return {"customer_id": customers, "salesman_id": salesmen(tables)}


def _split_broadcastable(
    dims: _DimensionsByKey,
) -> tuple[_DimensionsByKey, _DimensionsByKey]:
    """Return the broadcastable dimensions, which can be joined after all shuffles, and the rest."""
    small_dims = {key: table for key, table in dims.items() if fits_broadcast(table)}
    return small_dims, {
        key: table for key, table in dims.items() if key not in small_dims
    }


def _join_people(df: DataFrame, dims: _DimensionsByKey, hot: HotGroups) -> DataFrame:
    """Left join the given customer and salesman dimensions.

    If there are two and neither is broadcastable, they are first joined to the distinct (customer,
    salesman) pairs. Customers rarely change salesman, so there are few pairs, and ``df`` then
    needs one shuffle instead of two.
    """
    if len(dims) < 2 or any(map(fits_broadcast, dims.values())):
        return _join_each_dimension(df, dims, hot)
    return lookup_join_null_safe(
        df, _build_pair_lookup(hot.rows, dims), _PEOPLE_ID_COLUMNS, stored=hot
    )


def _repartition_and_join_people(
    lines: DataFrame,
    sort_columns: Sequence[str],
    dims: _DimensionsByKey,
    hot: HotGroups,
) -> DataFrame:
    """Like :func:`_join_people`, for large dimensions and lines that will be shuffled again.

    A group's lines share a customer and salesman, so this shuffle co-locates them, and a row number
    within the group replaces their order id and line number. The output is sorted by customer,
    salesman and product, so the dimension attributes compress well in the next shuffle.
    The input must not contain hot groups.
    """
    if len(dims) == 1:
        [(key, table)] = dims.items()
    else:
        key, table = _PAIR, _with_pair_key(
            materialize(_build_pair_lookup(lines, dims))
        ).drop(*_PEOPLE_ID_COLUMNS)
        lines = _with_pair_key(lines)

    def add_row_number(df: DataFrame, layout: Sequence[str]) -> DataFrame:
        if key == _PAIR:
            # Extract the ids from the pair key so that they are not shuffled twice.
            df = df.withColumns(
                {name: F.col(_PAIR)[name] for name in _PEOPLE_ID_COLUMNS}
            )
            layout = [_PAIR, *layout]
        window = Window.partitionBy(
            *_PEOPLE_ID_COLUMNS, "product_id", "order_date", *layout
        )
        return df.withColumn(_PLACE, F.row_number().over(window.orderBy(*sort_columns)))

    joined = lookup_join_after_step(
        add_row_number, MART_GROUP_KEY, lines, table, key, hot, "left"
    )
    attrs = table.drop(key).columns
    # Keep columns that vary by row adjacent, so the rest form one repeated, compressible run.
    return joined.select(
        *HEADER_VALUES, *attrs, "product_id", _PLACE, "unit_price", "quantity"
    )


def _join_each_dimension(
    df: DataFrame, dims: _DimensionsByKey, hot: HotGroups
) -> DataFrame:
    for key, table in dims.items():
        df = lookup_join(df, table, key, stored=hot)
    return df


def _with_pair_key(df: DataFrame) -> DataFrame:
    """Add the pair key with nullable fields, as a nullability mismatch makes a join reshuffle."""
    pair_type = df.select(*_PEOPLE_ID_COLUMNS).schema.simpleString()
    return df.withColumn(_PAIR, F.struct(*_PEOPLE_ID_COLUMNS).cast(pair_type))


def _build_pair_lookup(source: DataFrame, dims: _DimensionsByKey) -> DataFrame:
    """Return the distinct (customer, salesman) pairs with the attributes of both dimensions."""
    pairs = materialize(source.select(*_PEOPLE_ID_COLUMNS).distinct())
    return _join_each_dimension(
        pairs, dims, HotGroups(pairs, ["customer_id"], ["salesman_id"])
    )


def _materialize_product_dimension(tables: Tables) -> DataFrame:
    """Materialize the product and category attributes so that Spark knows their actual size.

    They are joined at the lines' last shuffle, so lines are never shuffled with long descriptions.
    """
    return materialize(categorised_products(tables))
