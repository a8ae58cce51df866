"""Explicit input schemas. Schema inference is never used.

``record_id`` identifies a record within a topic and ``arrived_at`` is its arrival timestamp in
local time. Together they define the arrival order. A resent payload counts as a new record.
"""

API_RECORDS = (
    "record_id bigint, shard bigint, shard_pos bigint, sender string,"
    " arrived_at timestamp_ntz, line string"
)
APP_RECORDS = "record_id bigint, arrived_at timestamp_ntz, line string"
MESSAGES = "record_id bigint, arrived_at timestamp_ntz, body string"
TOPIC_MESSAGES = "record_id bigint, topic string, arrived_at timestamp_ntz, body string"
KEYED_MESSAGES = f"{TOPIC_MESSAGES}, message_key binary"
PROFILE_CHANGES = (
    "record_id bigint, arrived_at timestamp_ntz, is_add boolean,"
    " userid string, user_name string, age int, sex string"
)
PRODUCT_ORDERS = (
    "order_id bigint, user_id bigint, product string, amount int,"
    " rowtime timestamp_ntz, proctime timestamp_ntz"
)
USER_PROFILES = "row_id bigint, userid string, user_name string, age int, sex string"
FILE_LINES = "source_file string, line string"
HOST_RULES = "rule_no bigint, host_prefix string, host_class string"
OFFSET_COMMITS = (
    "commit_id bigint, consumer_group string, shard bigint, next_pos bigint,"
    " committed_at timestamp_ntz"
)

REQUIRED_JSON_FIELDS = frozenset({"is_add", "order_id", "proctime"})
"""A message is malformed if its schema declares one of these fields and it is missing or null."""
