"""Explicit schemas of the input tables and of the curated tables.

Reading with an explicit schema keeps scans from inferring types, lets Spark prune
nested columns, and makes a JSON body parse into exactly the raw store's shape.
"""

from pyspark.sql import types as T

OPENFDA = T.StructType([
    T.StructField("device_class", T.StringType()),
    T.StructField("device_name", T.StringType()),
    T.StructField("medical_specialty_description", T.StringType()),
    T.StructField("regulation_number", T.StringType()),
])

DEVICE = T.StructType([
    T.StructField("device_sequence_number", T.StringType()),
    T.StructField("brand_name", T.StringType()),
    T.StructField("generic_name", T.StringType()),
    T.StructField("manufacturer_d_name", T.StringType()),
    T.StructField("model_number", T.StringType()),
    T.StructField("catalog_number", T.StringType()),
    T.StructField("lot_number", T.StringType()),
    T.StructField("device_report_product_code", T.StringType()),
    T.StructField("implant_flag", T.StringType()),
    T.StructField("udi_di", T.StringType()),
    T.StructField("openfda", OPENFDA),
])

MDR_TEXT = T.StructType([
    T.StructField("mdr_text_key", T.StringType()),
    T.StructField("text_type_code", T.StringType()),
    T.StructField("text", T.StringType()),
])

PATIENT = T.StructType([
    T.StructField("patient_sequence_number", T.StringType()),
    T.StructField("patient_age", T.StringType()),
    T.StructField("patient_sex", T.StringType()),
    T.StructField("patient_weight", T.StringType()),
    T.StructField("patient_problems", T.ArrayType(T.StringType())),
    T.StructField("sequence_number_outcome", T.ArrayType(T.StringType())),
])

# The report document as published: every leaf is text.
REPORT = T.StructType([
    T.StructField("mdr_report_key", T.StringType()),
    T.StructField("report_number", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("report_source_code", T.StringType()),
    T.StructField("reporter_occupation_code", T.StringType()),
    T.StructField("adverse_event_flag", T.StringType()),
    T.StructField("product_problem_flag", T.StringType()),
    T.StructField("manufacturer_name", T.StringType()),
    T.StructField("number_devices_in_event", T.StringType()),
    T.StructField("number_patients_in_event", T.StringType()),
    T.StructField("date_received", T.StringType()),
    T.StructField("date_of_event", T.StringType()),
    T.StructField("date_report", T.StringType()),
    T.StructField("source_type", T.ArrayType(T.StringType())),
    T.StructField("type_of_report", T.ArrayType(T.StringType())),
    T.StructField("product_problems", T.ArrayType(T.StringType())),
    T.StructField("device", T.ArrayType(DEVICE)),
    T.StructField("mdr_text", T.ArrayType(MDR_TEXT)),
    T.StructField("patient", T.ArrayType(PATIENT)),
])

LANDING = [
    T.StructField("_partition", T.StringType()),
    T.StructField("_export_date", T.DateType()),
    T.StructField("_src_file", T.StringType()),
    T.StructField("_loaded_at", T.TimestampNTZType()),
]

# Raw store: one report document per row plus its landing columns.
DEVICE_REPORTS = T.StructType(REPORT.fields + LANDING)

# The store this package writes: the raw rows plus, for landed lines, the line number and
# the JSON payload as fetched (null for rows carried over from an older store).
RAW_STORE = T.StructType(DEVICE_REPORTS.fields + [
    T.StructField("_line_no", T.LongType()),
    T.StructField("_payload", T.StringType()),
])

STAGED_RECORDS = T.StructType([
    T.StructField("src_file", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

MANIFEST_ENTRIES = T.StructType([
    T.StructField("export_date", T.StringType()),
    T.StructField("captured_at", T.TimestampNTZType()),
    T.StructField("position", T.LongType()),
    T.StructField("file", T.StringType()),
    T.StructField("records", T.LongType()),
])

LOAD_LEDGER = T.StructType([
    T.StructField("partition", T.StringType()),
    T.StructField("file_url", T.StringType()),
    T.StructField("manifest_records", T.LongType()),
    T.StructField("loaded_records", T.LongType()),
    T.StructField("export_date", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("load_ts", T.TimestampNTZType()),
])

SEGMENT_VECTORS = T.StructType([
    T.StructField("mdr_text_key", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])

NARRATIVE_LABELS = T.StructType([
    T.StructField("mdr_text_key", T.StringType()),
    T.StructField("failure_mode", T.StringType()),
    T.StructField("severity_bucket", T.StringType()),
    T.StructField("labeled_by", T.StringType()),
    T.StructField("labeled_at", T.TimestampNTZType()),
])

SEARCH_REQUESTS = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("query_text", T.StringType()),
    T.StructField("product_code", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("k", T.IntegerType()),
    T.StructField("query_embedding", T.ArrayType(T.FloatType())),
    T.StructField("asked_at", T.TimestampNTZType()),
])

TABLES = {
    "device_reports": DEVICE_REPORTS,
    "staged_records": STAGED_RECORDS,
    "manifest_entries": MANIFEST_ENTRIES,
    "load_ledger": LOAD_LEDGER,
    "segment_vectors": SEGMENT_VECTORS,
    "narrative_labels": NARRATIVE_LABELS,
    "search_requests": SEARCH_REQUESTS,
}

# Ledger columns the load jobs report.
LEDGER_VIEW = ["partition", "status", "loaded_records", "manifest_records", "export_date"]

LEARNED_LABELS = T.StructType([
    T.StructField("mdr_text_key", T.StringType()),
    T.StructField("failure_mode", T.StringType()),
    T.StructField("severity_bucket", T.StringType()),
])

FAILURE_MODES = [
    "Device Malfunction",
    "Use Error",
    "Material or Component Failure",
    "Software or Connectivity",
    "Packaging or Sterility",
    "Patient Injury",
    "No Clear Failure",
]

SEVERITY_BUCKETS = ["Death", "Serious Injury", "Malfunction Only", "Unclear"]

DESCRIPTION = "Description of Event or Problem"
