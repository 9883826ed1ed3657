"""Schemas of the input tables."""

from collections.abc import Mapping

KEY = "customer_id"
LABEL = "churned"

# The 15 customer attributes, in file column order.
ATTRIBUTES = {
    "age": "int",
    "gender": "string",
    "category": "string",
    "purchase_amount": "double",
    "quantity": "int",
    "rating": "int",
    "review_length": "int",
    "days_since_last_purchase": "int",
    "total_past_purchases": "int",
    "returns": "int",
    "discount_used": "int",
    "payment_method": "string",
    "device": "string",
    "is_member": "int",
    "purchase_date": "date",
}
NUMERIC_ATTRIBUTES = tuple(
    name for name, dtype in ATTRIBUTES.items() if dtype in ("int", "double")
)
TEXT_ATTRIBUTES = ("category", "gender", "device", "payment_method")

CUSTOMER_COLUMNS = {KEY: "string", **ATTRIBUTES, LABEL: "int"}

# In the feeds and logs, rows with the same value in the first column are duplicate deliveries.
TABLE_SCHEMAS = {
    "customer_records": CUSTOMER_COLUMNS,
    "customer_csv_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "int",
        "raw_line": "string",
    },
    "customer_updates": {
        "update_id": "bigint",
        KEY: "string",
        "changed_at": "timestamp",
        "received_at": "timestamp",
        "is_deleted": "boolean",
        **ATTRIBUTES,
        LABEL: "int",
    },
    "scoring_requests": {
        "request_id": "bigint",
        KEY: "string",
        "requested_at": "timestamp",
        **ATTRIBUTES,
    },
    "score_log": {
        "score_id": "bigint",
        "model_name": "string",
        KEY: "string",
        "scored_at": "timestamp",
        "score": "double",
        "prediction": "int",
        LABEL: "int",
    },
    "purchase_log": {
        "purchase_id": "bigint",
        KEY: "string",
        "purchased_at": "timestamp",
        "received_at": "timestamp",
        "category": "string",
        "purchase_amount": "double",
        "quantity": "int",
        "rating": "int",
        "discount_used": "int",
        "payment_method": "string",
        "device": "string",
        "review_text": "string",
    },
    "return_log": {
        "return_id": "bigint",
        "purchase_id": "bigint",
        "returned_at": "timestamp",
        "received_at": "timestamp",
        "reason": "string",
    },
    "model_weights": {
        "term_id": "bigint",
        "input_name": "string",
        "match_value": "string",
        "weight": "double",
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
