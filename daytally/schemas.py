"""Declared schemas of the input tables.

Every read binds columns by name against these types, so a drifting source
fails loudly instead of being re-inferred. Timestamps are local times without a
zone (``timestamp_ntz``); money is exact decimal.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

VAS_SERVICES = T.StructType([
    T.StructField("service_name", T.StringType()),
    T.StructField("status", T.IntegerType()),
])

VAS_CHANNELS = T.StructType([
    T.StructField("channel", T.StringType()),
    T.StructField("status", T.IntegerType()),
])

REVENUE_VAS = T.StructType([
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("revenue", MONEY),
    T.StructField("abonnement", T.LongType()),
])

# accumulate_by_day, new_register_by_day and cancle_by_day share this layout.
SERVICE_DAILY_FACTS = T.StructType([
    T.StructField("service_name", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("quantity", T.LongType()),
])

CHANNEL_REPORT_BY_DAY = T.StructType([
    T.StructField("channel", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("quantity", T.LongType()),
])

SUBSCRIPTION_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("subscriber_id", T.LongType()),
    T.StructField("service_name", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

EMPLOYEES = T.StructType([
    T.StructField("serial_number", T.DecimalType(38, 0)),
    T.StructField("company_name", T.StringType()),
    T.StructField("employee_markme", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("leave", T.IntegerType()),
])

# The five CSV fields as written, before typing.
EMPLOYEE_CSV_TEXT = T.StructType([
    T.StructField("serial_number", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("employee_markme", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("leave", T.StringType()),
])

EMPLOYEE_FEED = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    *EMPLOYEE_CSV_TEXT.fields,
])

CRM_CUSTOMERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("note", T.StringType()),
])

ACCOUNTS = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("opened_at", T.TimestampNTZType()),
])

EMPLOYEE_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("content", T.StringType()),
])

# The service revenue report as stored: four comparisons, then the months of this year and the last.
SERVICE_REVENUE_EXPORT = T.StructType([
    T.StructField("service_name", T.StringType()),
    T.StructField("specific_day", T.StringType()),
    *[T.StructField(name, MONEY) for name in ("mom_delta", "mom_pct", "yoy_delta", "yoy_pct")],
    *[T.StructField(f"{year}_{month:02d}", MONEY) for year in ("cur", "prev") for month in range(1, 13)],
])

TABLES = {
    "vas_services": VAS_SERVICES,
    "vas_channels": VAS_CHANNELS,
    "revenue_vas": REVENUE_VAS,
    "accumulate_by_day": SERVICE_DAILY_FACTS,
    "new_register_by_day": SERVICE_DAILY_FACTS,
    "cancle_by_day": SERVICE_DAILY_FACTS,
    "channel_report_by_day": CHANNEL_REPORT_BY_DAY,
    "subscription_events": SUBSCRIPTION_EVENTS,
    "employees": EMPLOYEES,
    "employee_feed": EMPLOYEE_FEED,
    "employee_files": EMPLOYEE_FILES,
    "service_revenue_daily_data_export": SERVICE_REVENUE_EXPORT,
    "crm_customers": CRM_CUSTOMERS,
    "accounts": ACCOUNTS,
}
