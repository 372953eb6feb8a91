"""Explicit schemas of the input tables; nothing is inferred on read."""

from pyspark.sql.types import (
    BooleanType, DecimalType, DoubleType, IntegerType, LongType, MapType, StringType, StructField,
    StructType, TimestampNTZType, TimestampType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RETAIL_SALES = _schema(
    ("line_id", LongType()), ("transaction_id", LongType()), ("sold_at", TimestampNTZType()),
    ("store_number", IntegerType()), ("sku", StringType()), ("product_class_code", StringType()),
    ("customer_id", LongType()), ("qty", LongType()), ("unit_price", DecimalType(10, 2)),
    ("discount", DecimalType(4, 2)), ("sale_value", DecimalType(18, 2)), ("on_promo", BooleanType()),
    ("loaded_at", TimestampNTZType()),
)

# The 17 fields of the load tool's results file, after the test id and folder name.
REQUEST_LOG = _schema(
    ("test_run", LongType()), ("scenario", StringType()), ("timeStamp", LongType()), ("elapsed", LongType()),
    ("label", StringType()), ("responseCode", StringType()), ("responseMessage", StringType()),
    ("threadName", StringType()), ("dataType", StringType()), ("success", BooleanType()),
    ("failureMessage", StringType()), ("bytes", LongType()), ("sentBytes", LongType()),
    ("grpThreads", IntegerType()), ("allThreads", IntegerType()), ("URL", StringType()),
    ("Latency", LongType()), ("IdleTime", LongType()), ("Connect", LongType()),
)

CLOCK_SERIES = _schema(
    ("test_run", LongType()), ("scenario", StringType()), ("line_no", IntegerType()),
    ("elapsed_time", StringType()), ("series_name", StringType()), ("value", DoubleType()),
)

HOST_UTILIZATION = _schema(
    ("test_run", LongType()), ("scenario", StringType()), ("line_no", IntegerType()),
    ("elapsed_time", StringType()), ("cpu", StringType()), ("gpu1", StringType()), ("gpu2", StringType()),
)

PROMPTS = _schema(("prompt_id", LongType()), ("prompt", StringType()))

TOOL_CALLS = _schema(
    ("call_id", StringType()), ("run_id", StringType()), ("test_run", LongType()), ("step_no", IntegerType()),
    ("tool_name", StringType()), ("started_at", TimestampNTZType()), ("execution_time", DoubleType()),
)

CALL_SAMPLES = _schema(
    ("call_id", StringType()), ("sample_no", IntegerType()), ("sampled_at", TimestampNTZType()),
    ("cpu", DoubleType()), ("gpu1", DoubleType()), ("gpu2", DoubleType()),
)

EMISSIONS = _schema(
    ("source_file", StringType()), ("row_no", IntegerType()), ("timestamp", TimestampNTZType()),
    ("duration", DoubleType()), ("emissions", DoubleType()), ("emissions_rate", DoubleType()),
    ("cpu_energy", DoubleType()), ("gpu_energy", DoubleType()), ("ram_energy", DoubleType()),
    ("energy_consumed", DoubleType()),
)

AGENT_SPANS = _schema(
    ("span_id", StringType()), ("agentrun_id", StringType()), ("parent_id", StringType()), ("name", StringType()),
    ("span_kind", StringType()), ("start_time", TimestampType()), ("end_time", TimestampType()),
    ("status_code", StringType()), ("input", StringType()), ("output", StringType()),
    ("attributes", MapType(StringType(), StringType())), ("exported_at", TimestampType()),
)

TOOL_EVALUATIONS = _schema(
    ("tool_name", StringType()), ("span_id", StringType()), ("timestamp", TimestampNTZType()),
    ("execution_seconds", DoubleType()), ("score", IntegerType()), ("label", StringType()),
    ("explanation", StringType()), ("energy_kwh", DoubleType()), ("source_path", StringType()),
)

# The 14-column evaluation log, in its fixed column order.
EVAL_LOG = _schema(
    ("tool_name", StringType()), ("id", StringType()), ("id_tool", StringType()), ("timestamp", TimestampNTZType()),
    ("execution_time", DoubleType()), ("score", IntegerType()), ("label", StringType()),
    ("total_energy", DoubleType()), ("cpu_energy", DoubleType()), ("gpu_energy", DoubleType()),
    ("ram_energy", DoubleType()), ("emissions_rate", DoubleType()), ("cpu_utilization", DoubleType()),
    ("gpu_utilization", DoubleType()),
)

TABLES = {
    "retail_sales": RETAIL_SALES,
    "request_log": REQUEST_LOG,
    "active_threads": CLOCK_SERIES,
    "response_times": CLOCK_SERIES,
    "host_utilization": HOST_UTILIZATION,
    "prompts": PROMPTS,
    "tool_calls": TOOL_CALLS,
    "call_samples": CALL_SAMPLES,
    "emissions": EMISSIONS,
    "agent_spans": AGENT_SPANS,
    "tool_evaluations": TOOL_EVALUATIONS,
}
