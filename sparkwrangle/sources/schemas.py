"""Declared schemas of the raw input tables (Spark SQL DDL)."""

SCHEMAS = {
    "loan_applications": (
        "application_id string, application_date date, applicant_name string, email string, "
        "phone string, channel string, state string, requested_amount bigint"
    ),
    "credit_checks": (
        "credit_check_id string, application_id string, check_time timestamp_ntz, "
        "result string, score int"
    ),
    "loans": (
        "loan_id string, application_id string, amount bigint, funded_date timestamp_ntz, "
        "term_months int"
    ),
    "payments": (
        "txn_id string, customer_id string, amount double, status string, txn_date string, "
        "category string, product_id string, quantity int, state string, loaded_at timestamp_ntz"
    ),
    "user_actions": (
        "event_id string, user_id string, action string, event_time timestamp_ntz, "
        "arrival_time timestamp_ntz, value double, device string"
    ),
    "service_logs": "log_id bigint, received_at timestamp_ntz, host string, line string",
    "order_feed": "line_id bigint, source_file string, line_no bigint, line string",
    "profile_records": "record_id bigint, received_at timestamp_ntz, source string, payload string",
    "setting_layers": (
        "tenant_id string, layer int, layer_name string, setting_key string, "
        "setting_value string, updated_at timestamp_ntz"
    ),
    "catalog_snapshots": (
        "product_id string, snapshot_month date, product_name string, category string, "
        "price double, stock bigint"
    ),
    "code_lists": "list_name string, code string, label string, sort_order int",
}
