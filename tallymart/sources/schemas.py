"""Names, keys and schemas of the input tables."""

DIMENSION_TABLES = ("customers", "employees", "products", "product_categories")
SOURCE_TABLES = ("order_headers", "order_items", *DIMENSION_TABLES)
# From the landing zone onward, order_items is denormalized to include its header columns.
WAREHOUSE_TABLES = ("order_items", *DIMENSION_TABLES)

HEADER_KEY = ("order_id",)
HEADER_VALUES = ("customer_id", "salesman_id", "order_date")
LINE_KEY = ("order_id", "item_id")
LINE_VALUES = ("product_id", "quantity", "unit_price")
WAREHOUSE_KEYS = {
    "order_items": LINE_KEY,
    "customers": ("customer_id",),
    "employees": ("employee_id",),
    "products": ("product_id",),
    "product_categories": ("category_id",),
}

_HEADER_SCHEMA = (
    "order_id bigint, customer_id bigint, salesman_id bigint, order_date timestamp_ntz"
)
_LINE_SCHEMA = (
    "order_id bigint, item_id bigint, product_id bigint,"
    " quantity decimal(8,2), unit_price decimal(12,2)"
)
_CUSTOMER_SCHEMA = "customer_id bigint, name string, credit_limit decimal(12,2)"
_EMPLOYEE_SCHEMA = (
    "employee_id bigint, first_name string, last_name string,"
    " phone string, job_title string, manager_id bigint"
)
_PRODUCT_SCHEMA = (
    "product_id bigint, product_name string, description string, category_id bigint"
)
_CATEGORY_SCHEMA = "category_id bigint, category_name string"
_CHANGE_SCHEMA = "change_id bigint, change_type string, changed_at timestamp"

# The 29 run log columns, ordered to match existing log tables.
RUN_LOG_SCHEMA = """
    job_name string, job_run_id string, seq int, job_type string,
    total_start_time timestamp, total_end_time timestamp, total_elapsed_time string,
    s3_start_time timestamp, s3_end_time timestamp, s3_elapsed_time string,
    dw_start_time timestamp, dw_end_time timestamp, dw_elapsed_time string,
    dm_start_time timestamp, dm_end_time timestamp, dm_elapsed_time string,
    error_id string, error_desc string, error_time timestamp,
    job_exec_info string, main_table string,
    ingest_cnt int, insert_cnt int, update_cnt int, delete_cnt int,
    process_insert_cnt int, process_update_cnt int, process_delete_cnt int, process_total_cnt int
"""

SCHEMAS = {
    "order_headers": _HEADER_SCHEMA,
    "order_items": _LINE_SCHEMA,
    "customers": _CUSTOMER_SCHEMA,
    "customers_next": _CUSTOMER_SCHEMA,
    "employees": _EMPLOYEE_SCHEMA,
    "employees_next": _EMPLOYEE_SCHEMA,
    "products": _PRODUCT_SCHEMA,
    "products_next": _PRODUCT_SCHEMA,
    "product_categories": _CATEGORY_SCHEMA,
    "product_categories_next": _CATEGORY_SCHEMA,
    "order_header_changes": f"{_CHANGE_SCHEMA}, {_HEADER_SCHEMA}",
    "order_item_changes": f"{_CHANGE_SCHEMA}, {_LINE_SCHEMA}",
    "etl_job_log": RUN_LOG_SCHEMA,
    "run_events": (
        "event_id bigint, job_run_id string, job_name string,"
        " event_type string, event_time timestamp, detail string"
    ),
    "collection_entries": "entry_id bigint, uuid string, name string, cmetadata string",
    "dm_sales_legacy": (
        "product_id bigint, customer_id bigint, salesman_id bigint, order_date string,"
        " quantity decimal(8,2), unit_price decimal(12,2),"
        " curr_mm_amount decimal(18,4), prev_mm_amount decimal(18,4),"
        " curr_mm_accm_amount decimal(18,4), prev_mm_accm_amount decimal(18,4)"
    ),
}
