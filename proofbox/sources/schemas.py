"""Declared schemas of the raw tables, defining the columns that jobs can rely on."""

# Column names and Spark types of every raw table, in column order.
SOURCE_COLUMNS: dict[str, dict[str, str]] = {
    "sales_customers": {
        "customerid": "bigint",
        "first_name": "string",
        "last_name": "string",
        "email_address": "string",
        "phone_number": "string",
        "address": "string",
        "city": "string",
        "state": "string",
        "country": "string",
        "continent": "string",
        "postal_zip_code": "string",
        "gender": "string",
        "customer_loyalty_score": "double",
    },
    "sales_franchises": {
        "franchiseid": "bigint",
        "name": "string",
        "city": "string",
        "district": "string",
        "zipcode": "string",
        "country": "string",
        "size": "string",
        "longitude": "double",
        "latitude": "double",
        "supplierid": "bigint",
    },
    "sales_suppliers": {
        "supplierid": "bigint",
        "name": "string",
        "ingredient": "string",
        "continent": "string",
        "city": "string",
        "district": "string",
        "size": "string",
        "longitude": "double",
        "latitude": "double",
        "approved": "string",
    },
    "sales_transactions": {
        "transactionid": "bigint",
        "customerid": "bigint",
        "franchiseid": "bigint",
        "datetime": "timestamp",
        "product": "string",
        "quantity": "bigint",
        "unitprice": "bigint",
        "totalprice": "bigint",
        "paymentmethod": "string",
        "cardnumber": "bigint",
    },
    "media_customer_reviews": {
        "new_id": "bigint",
        "franchiseid": "bigint",
        "review_date": "timestamp",
        "review": "string",
    },
    "task_attempts": {
        "attempt_id": "bigint",
        "dag_id": "string",
        "task_id": "string",
        "run_id": "string",
        "try_number": "int",
        "state": "string",
        "started_at": "timestamp",
        "ended_at": "timestamp",
        "log_url": "string",
    },
    "envelopes": {
        "event_id": "bigint",
        "ts": "timestamp",
        "source": "string",
        "detail_type": "string",
        "detail": "string",
    },
    "primary_logs": {
        "dag_id": "string",
        "run_id": "string",
        "task_id": "string",
        "try_number": "int",
        "content": "string",
    },
    "log_lines": {"stream_name": "string", "line_no": "bigint", "message": "string"},
    "incidents": {
        "incident_id": "bigint",
        "started_at": "timestamp",
        "ended_at": "timestamp",
        "dag_id": "string",
        "task_id": "string",
        "run_id": "string",
        "try_number": "int",
        "error_type": "string",
        "retry_count": "int",
        "previous_attempts": "array<string>",
        "validation_passed": "boolean",
        "merged": "boolean",
        "retrigger_run_id": "string",
        "retrigger_succeeded": "boolean",
    },
    "file_changes": {
        "incident_id": "bigint",
        "added": "string",
        "removed": "string",
        "path": "string",
    },
    "described_columns": {
        "incident_id": "bigint",
        "table_name": "string",
        "row_no": "int",
        "col_name": "string",
        "data_type": "string",
    },
}

# Optional columns are filled with nulls when absent from the source.
OPTIONAL_COLUMNS = {("sales_customers", "customer_loyalty_score")}

# The raw tables that the sales warehouse is built from.
SALES_SOURCES = (
    "sales_customers",
    "sales_franchises",
    "sales_suppliers",
    "sales_transactions",
    "media_customer_reviews",
)

PRESENT = "present"
MISSING = "missing"
OPTIONAL_ABSENT = "optional_absent"
UNDECLARED = "undeclared"


def source_schema(name: str) -> str:
    """Return a raw table's declared schema as a DDL string."""
    return ", ".join(
        f"{column} {dtype}" for column, dtype in SOURCE_COLUMNS[name].items()
    )


def column_statuses(name: str, actual_columns: list[str]) -> dict[str, str]:
    """Map each declared or actual column's lowercase name to its status, ignoring column order."""
    statuses = {
        column: OPTIONAL_ABSENT if (name, column) in OPTIONAL_COLUMNS else MISSING
        for column in SOURCE_COLUMNS[name]
    }
    for column in map(str.lower, actual_columns):
        statuses[column] = PRESENT if column in SOURCE_COLUMNS[name] else UNDECLARED
    return statuses
