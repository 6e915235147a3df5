"""Fixed schemas for inputs whose structure does not depend on a source table."""

CHANGE_LOG = "log_offset BIGINT, captured_at TIMESTAMP, channel STRING, record_key STRING, payload STRING"
DELIVERY_RECEIPTS = (
    "receipt_no BIGINT, log_offset BIGINT, partition_no INT, acked_at TIMESTAMP"
)
KEY_RULES = "table_name STRING, key_prefix STRING, key_field STRING"
CAPTURE_RULES = (
    "rule_no BIGINT, profile STRING, db_name STRING, table_pattern STRING, topic STRING"
)
COLUMN_CATALOG = (
    "table_name STRING, column_name STRING, data_type STRING, num_precision INT, num_scale INT,"
    " parent_table STRING"
)
