"""Test what jobs shuffle, materialize and write when tables exceed the broadcast threshold."""

import re
from functools import partial

import pytest
from pyspark.sql import functions as F

from tallymart.incremental.customers import update_customer_names
from tallymart.marts.lines import attach_headers, combine_orders, get_mart_items
from tallymart.marts.sales import build_sales_mart, build_traceable_sales
from tallymart.operators import lookups
from tallymart.operators.joins import join_on_keys
from tallymart.quality import legacy_mart
from tallymart.quality.keys import UniqueKey, find_key_violations
from tallymart.reports.categories import subtotals
from tallymart.session import session_settings
from tallymart.sizing import fits_broadcast
from tallymart.sources import partitioned
from tallymart.sources.partitioned import PartitionedTable
from tallymart.sources.partitioning import ByIdRange
from tallymart.sources.scratch import materialize, materialize_all
from tallymart.sources.stores import ParquetStore
from tallymart.streaming.inbox import backfill
from tallymart.streaming.orders import land_order_streams, read_landed_rows
from tallymart.streaming.sales import _filter_tables_to_batch, keep_monthly_amounts
from tests.support.frames import row_multiset, make_df

LINE_COUNT = 12_000
# Synthetic shop data. Only employees and categories fit the broadcast threshold of these tests.
SHOP = {
    "order_headers": (
        4000,
        "id order_id, nullif(id % 3000, 7) customer_id, nullif(id % 9, 1) salesman_id,"
        " make_timestamp_ntz(2025, nullif(id % 13, 0), 1, 0, 0, 0) order_date",
    ),
    "order_items": (
        LINE_COUNT,
        "id div 3 + 5 order_id, id % 3 item_id, if(id % 3 > 0, 1, id div 3 % 3010) product_id,"
        " cast(nullif(id % 7, 0) as decimal(8,2)) quantity,"
        " cast(id % 11 as decimal(12,2)) unit_price",
    ),
    "customers": (3000, "id customer_id, md5(string(id)) name"),
    "employees": (
        8,
        "id employee_id, 'Ann' first_name, string(id) last_name, '0.1' phone, 'Rep' job_title",
    ),
    "products": (
        3000,
        "id product_id, 'bolt' product_name, md5(string(id)) description, id % 5 category_id",
    ),
    "product_categories": (4, "id category_id, string(id) category_name"),
}


@pytest.fixture(scope="module")
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    session.conf.unset("spark.sql.parquet.compression.codec")
    return session


@pytest.fixture(scope="module")
def shop(session):
    return materialize_all(
        {name: make_range_df(session, *spec) for name, spec in SHOP.items()}
    )


@pytest.fixture
def texts(session, tmp_path):
    table = PartitionedTable(session, str(tmp_path))
    table.overwrite(
        make_range_df(session, LINE_COUNT, "id, md5(string(id)) text"),
        ByIdRange("id", 100, 2),
    )
    return table


def make_range_df(session, row_count, columns):
    return session.sql(f"select {columns} from range(0, {row_count}, 1, 1)")


def explain_plan(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def find_shuffles(df, column):
    """Return the descriptions of the plan's Exchange nodes that include ``column``."""
    nodes = explain_plan(df).split("\n\n")
    return [
        node
        for node in nodes
        if re.match(rf"(?s)\s*\(\d+\) Exchange.*\b{column}#", node)
    ]


def test_read_avoids_shuffle_after_replacing_few_keys_with_many_rows(session, texts):
    replacement_df = make_range_df(
        session, LINE_COUNT, "id % 2 id, sha2(string(id), 256) text"
    )
    texts.replace_keys(session.range(2), replacement_df)
    assert not find_shuffles(texts.read(), "text")
    assert row_multiset(texts.read(), F.length("text")) == {
        (32,): LINE_COUNT - 2,
        (64,): LINE_COUNT,
    }


def test_sales_mart_does_not_shuffle_amounts_or_broadcastable_attributes(session, shop):
    lines_df = materialize(attach_headers(shop["order_items"], shop["order_headers"]))
    mart_df = build_sales_mart(lines_df, shop)
    assert len(find_shuffles(mart_df, "quantity")) == 2
    assert not find_shuffles(mart_df, "amount") and not find_shuffles(mart_df, "phone")
    rows = row_multiset(mart_df)
    with session_settings(session, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        assert rows == row_multiset(build_sales_mart(lines_df, shop))


def record_calls(monkeypatch, target, name):
    """Patch a function with a spy and return the list that collects each call's arguments."""
    calls, original = [], getattr(target, name)

    def spy(*args):
        calls.append(args)
        return original(*args)

    monkeypatch.setattr(target, name, spy)
    return calls


@pytest.fixture
def most_rows_shuffled(monkeypatch):
    """Return a function giving the maximum input row count of any non-broadcast lookup.

    Only inputs that contain the given column are counted.
    """
    calls = record_calls(monkeypatch, lookups, "_salted")

    def get_max_row_count(column):
        shuffled_dfs = [
            df for df, lookup_df, *_ in calls if not fits_broadcast(lookup_df)
        ]
        return max(
            (df.count() for df in shuffled_dfs if column in df.columns), default=0
        )

    return get_max_row_count


@pytest.mark.parametrize(
    ("pick", "how"),
    [(lookups.rows_with_keys, "left_semi"), (lookups.rows_without_keys, "left_anti")],
)
def test_key_filters_do_not_shuffle_unmatched_rows(
    session, most_rows_shuffled, pick, how
):
    df = make_range_df(session, LINE_COUNT, "nullif(id, 3) key, id value")
    keys_df = make_range_df(session, 2000, "int(nullif(id div 2 * 9, 0)) key")
    assert row_multiset(pick(df, keys_df)) == row_multiset(
        join_on_keys(df, keys_df, ["key"], how)
    )
    assert 1000 <= most_rows_shuffled("value") < LINE_COUNT / 8


def test_anti_join_handles_too_many_keys_to_prefilter(session):
    keys_df = make_range_df(session, 200_000, "id * 2 id")
    assert lookups.rows_without_keys(session.range(100), keys_df).count() == 50


def test_read_shuffles_only_rows_that_updates_may_replace(
    session, texts, most_rows_shuffled
):
    unmatched_df = make_range_df(
        session, 2000, "xxhash64(id) id, sha2(string(id), 256) text"
    )
    replacement_df = make_range_df(session, 100, "id, 'new' text")
    texts.replace_keys(unmatched_df.union(replacement_df).select("id"), replacement_df)
    deleted_df = make_range_df(session, 300, "id, md5(string(id)) text")
    texts.replace_keys(
        unmatched_df.union(deleted_df).select("text"), replacement_df.limit(0)
    )
    texts.upsert(make_range_df(session, 10, "id, 'newer' text"), ["id"])
    assert row_multiset(texts.read(), F.length("text")) == {
        (32,): LINE_COUNT - 300,
        (3,): 90,
        (5,): 10,
    }
    assert 300 <= most_rows_shuffled("text") < LINE_COUNT / 8


def get_file_codecs(df):
    return {file.split(".")[-2] for file in df.inputFiles()}


def test_scratch_tables_use_zstd_unless_session_sets_codec(session):
    assert get_file_codecs(materialize(session.range(3))) == {"zstd"}
    with session_settings(session, {"spark.sql.parquet.compression.codec": "snappy"}):
        assert get_file_codecs(materialize(session.range(3))) == {"snappy"}


@pytest.fixture
def changed_shop(session, shop):
    delete_columns = "id change_id, 'D' change_type, timestamp_seconds(0) changed_at"
    change_feeds = {
        "order_header_changes": make_range_df(
            session, 1500, f"{delete_columns}, {SHOP['order_headers'][1]}"
        ),
        "order_item_changes": make_df(session, "order_item_changes", []),
    }
    return shop | change_feeds


def test_name_update_does_not_shuffle_unchanged_customers(
    session, tmp_path, most_rows_shuffled
):
    mart = PartitionedTable(session, str(tmp_path))
    initial_df = make_range_df(
        session, LINE_COUNT, "id customer_id, 'old' customer_name, 1 quantity"
    )
    mart.overwrite(initial_df, ByIdRange("customer_id", 100, 2))
    names_df = make_range_df(
        session,
        LINE_COUNT,
        "id customer_id, if(id < 1000, md5(string(id)), 'old') name",
    )
    assert update_customer_names(mart, names_df).count() == 1000
    assert most_rows_shuffled("quantity") < LINE_COUNT / 8
    assert row_multiset(mart.read(), "customer_id", "customer_name") == row_multiset(
        names_df
    )


def test_combine_orders_shuffles_headers_once(session, shop):
    with session_settings(session, {"spark.sql.adaptive.enabled": "false"}):
        headers_df = materialize(shop["order_headers"].replace(9, None, "order_id"))
        combined_df = combine_orders(headers_df, shop["order_items"])
        assert len(find_shuffles(combined_df, "customer_id")) == 1
        expected_df = headers_df.join(shop["order_items"], "order_id", "full")
        assert row_multiset(combined_df) == row_multiset(expected_df)


def test_stored_tables_use_zstd(session, texts, tmp_path_factory):
    store = ParquetStore(session, str(tmp_path_factory.mktemp("store")))
    store.overwrite("plain", session.range(3))
    store.append("plain", session.range(3))
    assert (
        get_file_codecs(store.read("plain"))
        == get_file_codecs(texts.read())
        == {"zstd"}
    )


def test_legacy_comparison_does_not_shuffle_counts_for_small_groups(shop, monkeypatch):
    tables = shop | {"order_items": shop["order_items"].where("product_id > 1")}
    lines_df = attach_headers(tables["order_items"], tables["order_headers"])
    legacy_df = materialize(build_sales_mart(materialize(lines_df), tables))
    materialize_calls = record_calls(monkeypatch, legacy_mart, "materialize")
    comparison_df = legacy_mart.compare_with_legacy(tables, legacy_df)
    assert not find_shuffles(materialize_calls[0][0], "count") and not find_shuffles(
        comparison_df, "state"
    )
    assert set(row_multiset(comparison_df, "verdict")) == {("accepted",)}


def test_filtering_tables_to_large_batch_does_not_shuffle_them(session, shop):
    batch_df = make_range_df(session, 2000, "id % 500 order_id, id % 500 product_id")
    products_df = _filter_tables_to_batch(batch_df, shop)["products"]
    assert not find_shuffles(products_df, "description")
    assert (
        products_df.where("product_id < 500").count() == 500
        and products_df.count() < 600
    )


def shuffle_partition_counts(df, column):
    """Return the partition counts of the shuffles that hash-partition by ``column``."""
    matches = re.findall(
        rf"hashpartitioning\([^)]*\b{column}#[^)]*, (\d+)\)", explain_plan(df)
    )
    return set(map(int, matches))


def test_subtotals_scale_shuffle_partitions_with_line_count(session, shop):
    doubled_shop = shop | {
        "order_items": shop["order_items"].union(shop["order_items"])
    }
    with session_settings(session, {"spark.sql.files.maxPartitionBytes": "256k"}):
        small_df = subtotals(shop)
        large_df = subtotals(doubled_shop)
        assert [
            max(shuffle_partition_counts(df, "customer_id"))
            for df in (small_df, large_df)
        ] == [12, 24]
    lines_df = materialize(
        get_mart_items(shop).join(shop["order_headers"], "order_id", "left")
    )
    counts = F.count("*"), F.count_distinct("order_id"), F.count_distinct("customer_id")
    totals_df = small_df.where("grain in ('category', 'all')").drop(
        "grain", "order_year", "order_month"
    )
    assert row_multiset(totals_df.drop("amount")) == row_multiset(
        lines_df.rollup("category_id").agg(*counts)
    )


@pytest.mark.parametrize("limit", ["8k", "-1"])
def test_sales_mart_scales_partitions_and_drops_line_ids_before_product_shuffle(
    session, shop, limit
):
    lines_df = materialize(attach_headers(shop["order_items"], shop["order_headers"]))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": limit,
        "spark.sql.files.maxPartitionBytes": "256k",
    }
    with session_settings(session, settings):
        small_df = build_sales_mart(lines_df, shop)
        large_df = build_sales_mart(lines_df.union(lines_df), shop)
        for mart_df, num_partitions in [(small_df, 12), (large_df, 24)]:
            people_shuffle, product_shuffle = find_shuffles(mart_df, "quantity")
            assert (
                f", {num_partitions})" in people_shuffle
                and f", {num_partitions})" in product_shuffle
            )
            assert not re.search("order_id|item_id", product_shuffle)
        rows = row_multiset(large_df)
    with session_settings(session, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        assert rows == row_multiset(build_sales_mart(lines_df.union(lines_df), shop))


def count_tombstones(session, table_dir):
    update_dirs = sorted(table_dir.glob("update=*"))
    return [
        session.read.parquet(str(path)).where("_removes").count()
        for path in update_dirs
    ]


def test_new_monthly_totals_write_no_tombstones(session, shop, tmp_path):
    lines_df = materialize(
        shop["order_items"].where("product_id = 1 and order_id < 100")
    )
    totals = PartitionedTable(session, str(tmp_path))
    backfill(
        partial(keep_monthly_amounts, tables=shop, totals=totals),
        lines_df,
        deliveries=2,
    )
    first_count, second_count = count_tombstones(session, tmp_path)
    assert first_count == 0 < second_count and row_multiset(
        totals.read(), "line_count"
    ) == {(2,): 87, (3,): 1}


def test_new_orders_write_no_tombstones(session, shop, tmp_path):
    headers_df = shop["order_headers"]
    lines_df = shop["order_items"]
    landed = PartitionedTable(session, str(tmp_path))
    job = partial(
        land_order_streams, landed=landed, partitioning=ByIdRange("order_id", 100, 2)
    )
    backfill(job, headers_df, lines_df, deliveries=2)
    first_count, second_count = count_tombstones(session, tmp_path)
    assert first_count == 0 < second_count
    assert row_multiset(read_landed_rows(landed)) == row_multiset(
        headers_df.join(lines_df, "order_id", "full")
    )


def test_key_validation_scales_shuffle_partitions_with_row_count(session):
    def find_violations(row_count):
        df = make_range_df(
            session, row_count, "if(id % 3 = 0, null, greatest(id, 2)) id"
        )
        return find_key_violations({"rows": df}, [UniqueKey("rows", ("id",))])

    with session_settings(session, {"spark.sql.files.maxPartitionBytes": "256k"}):
        small_df = find_violations(LINE_COUNT)
        large_df = find_violations(2 * LINE_COUNT)
    assert (
        max(shuffle_partition_counts(small_df, "id")) == 12
        and max(shuffle_partition_counts(large_df, "id")) == 24
    )
    assert row_multiset(small_df, "key_value", "row_count") == {
        (None, LINE_COUNT // 3): 1,
        ("2", 2): 1,
    }


def test_traceable_sales_do_not_shuffle_broadcastable_attributes(session, shop):
    sales_df = build_traceable_sales(shop["order_items"], shop)
    assert not find_shuffles(sales_df, "phone")
    rows = row_multiset(sales_df)
    with session_settings(session, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        assert rows == row_multiset(build_traceable_sales(shop["order_items"], shop))
