"""Curated star schema: the fact table, four child tables, the primary picks and joins.

Every child table is a row-local flattening of the raw store, so it can be
recomputed one ``_partition`` at a time. Report metrics never read a child table
directly: device and patient rows are first collapsed to one row per report
(``device_primary``, ``patient_primary``), so joins cannot inflate counts.

``device_primary`` and ``patient_primary`` are aggregations rather than ranking
windows: a ``min`` over an ordered struct is combined map-side before the shuffle,
so a report key holding a large share of the rows never lands in one task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmarket.functions.parsing import join_list, whole_number, ymd_date

SOURCE_URL_PREFIX = "https://api.fda.gov/device/event.json?search=mdr_report_key:"
SOURCE_URL_SUFFIX = "&limit=1"
CORPUS_MIN_LENGTH = 20

FACT_COLUMNS = [
    "mdr_report_key", "event_type", "report_source_code", "source_type", "reporter_occupation_code",
    "adverse_event_flag", "product_problem_flag", "type_of_report", "manufacturer_name",
    "report_number", "number_devices_in_event", "number_patients_in_event", "date_received",
    "date_of_event", "date_report", "reporting_lag_days", "report_year", "_partition", "_export_date",
]

PRIMARY_DEVICE_COLUMNS = ["brand_name", "generic_name", "device_manufacturer_name", "product_code",
                          "device_class", "medical_specialty"]


def fact_adverse_event(raw: DataFrame) -> DataFrame:
    """One typed fact row per raw report row; repeated rows and keys are kept."""
    received = ymd_date("date_received")
    event = ymd_date("date_of_event")
    return raw.select(
        "mdr_report_key", "event_type", "report_source_code",
        join_list("source_type").alias("source_type"),
        "reporter_occupation_code", "adverse_event_flag", "product_problem_flag",
        join_list("type_of_report").alias("type_of_report"),
        "manufacturer_name", "report_number",
        whole_number("number_devices_in_event").alias("number_devices_in_event"),
        whole_number("number_patients_in_event").alias("number_patients_in_event"),
        received.alias("date_received"),
        event.alias("date_of_event"),
        ymd_date("date_report").alias("date_report"),
        F.datediff(received, event).alias("reporting_lag_days"),
        F.year(received).alias("report_year"),
        "_partition", "_export_date",
    )


# Output column of dim_device -> its path inside one element of the device list.
DEVICE_FIELDS = {
    "device_sequence_number": "device_sequence_number",
    "brand_name": "brand_name",
    "generic_name": "generic_name",
    "device_manufacturer_name": "manufacturer_d_name",
    "model_number": "model_number",
    "catalog_number": "catalog_number",
    "lot_number": "lot_number",
    "product_code": "device_report_product_code",
    "implant_flag": "implant_flag",
    "udi_di": "udi_di",
    "device_class": "openfda.device_class",
    "openfda_device_name": "openfda.device_name",
    "medical_specialty": "openfda.medical_specialty_description",
    "regulation_number": "openfda.regulation_number",
}


def dim_device(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per element of each report's device list; nothing trimmed or case-folded.

    The per-field arrays (``device.brand_name``, ...) are zipped and exploded, so a
    consumer naming ``columns`` makes the scan read only those fields of the nested list.
    A null or empty list gives no rows; a null element gives a row of nulls.
    """
    names = list(DEVICE_FIELDS) if columns is None else [c for c in DEVICE_FIELDS if c in columns]
    zipped = F.arrays_zip(*[F.col(f"device.{DEVICE_FIELDS[n]}").alias(n) for n in names])
    return (raw.select("mdr_report_key", "_partition", F.explode(zipped).alias("d"))
            .select("mdr_report_key", *[F.col("d")[n].alias(n) for n in names], "_partition"))


def redaction_flag(text: Column) -> Column:
    """True when the text holds a ``(b)(4)`` or ``(b)(6)`` marker in any case, with no inner space."""
    low = F.lower(text)
    return low.contains("(b)(4)") | low.contains("(b)(6)")


def event_narrative(raw: DataFrame) -> DataFrame:
    """One row per narrative segment with non-null text; empty text is kept with length 0."""
    t = F.col("t")
    return (raw.select("mdr_report_key", "_partition", F.explode("mdr_text").alias("t"))
            .where(t["text"].isNotNull())
            .select(
                "mdr_report_key",
                t["mdr_text_key"].alias("mdr_text_key"),
                t["text_type_code"].alias("text_type_code"),
                t["text"].alias("narrative_text"),
                F.char_length(t["text"]).alias("narrative_length"),
                redaction_flag(t["text"]).alias("redaction_flag"),
                "_partition",
            ))


def patient_outcome(raw: DataFrame) -> DataFrame:
    """One row per patient; problem and outcome lists kept as compact JSON array text."""
    p = F.col("p")
    return (raw.select("mdr_report_key", "_partition", F.explode("patient").alias("p"))
            .select(
                "mdr_report_key",
                p["patient_sequence_number"].alias("patient_sequence_number"),
                p["patient_age"].alias("patient_age"),
                p["patient_sex"].alias("patient_sex"),
                p["patient_weight"].alias("patient_weight"),
                F.to_json(p["patient_problems"]).alias("patient_problems"),
                F.to_json(p["sequence_number_outcome"]).alias("outcome_codes"),
                "_partition",
            ))


def bridge_device_problem(raw: DataFrame) -> DataFrame:
    """One row per non-null listed device problem; repeats within a list are kept."""
    return (raw.select("mdr_report_key", F.explode("product_problems").alias("device_problem"), "_partition")
            .where(F.col("device_problem").isNotNull()))


def _nulls_last_key(cols: list[str]) -> list[Column]:
    """Struct fields that sort like ``ORDER BY c1 ASC NULLS LAST, c2 ASC NULLS LAST, ...``."""
    out = []
    for i, c in enumerate(cols):
        out.append(F.col(c).isNull().alias(f"n{i}"))
        out.append(F.col(c).alias(f"v{i}"))
    return out


PRIMARY_ORDER = ["device_sequence_number", "brand_name", "product_code", "generic_name",
                 "device_manufacturer_name", "device_class", "medical_specialty"]


def device_primary(devices: DataFrame) -> DataFrame:
    """One primary device per report key (null keys form one group).

    Order: sequence number as text ('10' before '2'), then brand, product code, generic
    name, manufacturer, class and specialty, each ascending with nulls last.
    """
    order = PRIMARY_ORDER
    best = F.min(F.struct(*_nulls_last_key(order))).alias("best")
    picked = devices.groupBy("mdr_report_key").agg(best)
    fields = {c: F.col("best")[f"v{i}"] for i, c in enumerate(order)}
    return picked.select("mdr_report_key", *[fields[c].alias(c) for c in PRIMARY_DEVICE_COLUMNS])


def patient_primary(patients: DataFrame) -> DataFrame:
    """One sex per report with patients: the smallest non-blank value, else ``Unknown``."""
    return (patients.groupBy("mdr_report_key")
            .agg(F.coalesce(F.min(F.nullif(F.col("patient_sex"), F.lit(""))), F.lit("Unknown"))
                 .alias("patient_sex")))


def narrative_enriched(narratives: DataFrame, facts: DataFrame, primary: DataFrame) -> DataFrame:
    """Each segment with its report's attributes and its primary device."""
    f = facts.where(F.col("mdr_report_key").isNotNull()).select(
        "mdr_report_key", "event_type", "date_received", "report_year", "reporter_occupation_code")
    n = narratives.where(F.col("mdr_report_key").isNotNull()).select(
        "mdr_report_key", "mdr_text_key", "text_type_code", "narrative_text", "narrative_length",
        "redaction_flag")
    p = primary.where(F.col("mdr_report_key").isNotNull())
    return (n.join(f, "mdr_report_key").join(p, "mdr_report_key", "left")
            .select("mdr_report_key", "mdr_text_key", "text_type_code", "narrative_text",
                    "narrative_length", "redaction_flag", "event_type", "date_received", "report_year",
                    "reporter_occupation_code", *PRIMARY_DEVICE_COLUMNS))


def citation_title(brand: Column, event_type: Column, year: Column) -> Column:
    """``<brand> - <event type>, <year>`` with ``(unknown device)``, ``?``, ``?`` for nulls."""
    return F.concat(F.coalesce(brand, F.lit("(unknown device)")), F.lit(" - "),
                    F.coalesce(event_type, F.lit("?")), F.lit(", "),
                    F.coalesce(year.cast("string"), F.lit("?")))


def source_url(report_key: Column) -> Column:
    return F.concat(F.lit(SOURCE_URL_PREFIX), report_key, F.lit(SOURCE_URL_SUFFIX))


def searchable_segments(narratives: DataFrame) -> DataFrame:
    """The segments of the search corpus with their partition and text, without any join.

    Every segment comes from a report that is also a fact, so the corpus joins add attributes but lose no segment.
    """
    return (narratives.where(F.col("mdr_report_key").isNotNull() & (F.col("narrative_length") >= CORPUS_MIN_LENGTH))
            .select("_partition", "mdr_text_key", "narrative_text"))


def search_corpus(narratives: DataFrame, facts: DataFrame, primary: DataFrame) -> DataFrame:
    """Searchable segments (20 or more characters) with citation title and record link."""
    f = facts.where(F.col("mdr_report_key").isNotNull()).select(
        "mdr_report_key", "event_type", "report_year", "report_number")
    n = (narratives.where(F.col("mdr_report_key").isNotNull()
                          & (F.col("narrative_length") >= CORPUS_MIN_LENGTH))
         .select("mdr_report_key", "mdr_text_key", "narrative_text", "text_type_code", "redaction_flag"))
    p = primary.where(F.col("mdr_report_key").isNotNull()).select(
        "mdr_report_key", "product_code", "brand_name", "medical_specialty", "device_class")
    j = n.join(f, "mdr_report_key").join(p, "mdr_report_key", "left")
    return j.select(
        "mdr_text_key", "mdr_report_key", "narrative_text", "text_type_code", "redaction_flag",
        "event_type", "report_year", "report_number", "product_code", "brand_name",
        "medical_specialty", "device_class",
        citation_title(F.col("brand_name"), F.col("event_type"), F.col("report_year")).alias("citation_title"),
        source_url(F.col("mdr_report_key")).alias("source_url"),
    )


def left_join_on_key(left: DataFrame, rights: list[DataFrame], spread_by: list[str], key: str = "mdr_report_key") -> DataFrame:
    """``left`` left-joined to each of ``rights`` on a text key.

    A null key matches nothing. Such rows go by a hash of the columns ``spread_by`` instead,
    behind a character that no key begins with, so a large share of them cannot pile into one task.
    """
    stand_in = F.concat(F.lit("\0"), F.xxhash64(*spread_by).cast("string"))
    joined = left.withColumn("_key", F.coalesce(F.col(key), stand_in))
    names: list[str] = []
    for right in rights:
        names += [c for c in right.columns if c != key]
        joined = joined.join(right.where(F.col(key).isNotNull()).withColumnRenamed(key, "_key"), "_key", "left")
    return joined.select(*left.columns, *names)


def event_star(facts: DataFrame, primary: DataFrame, patients_primary: DataFrame) -> DataFrame:
    """One row per fact row with its primary device and patient; no report is lost.

    ``manufacturer_name`` here is the primary device's manufacturer, not the fact column.
    """
    f = facts.select("mdr_report_key", "event_type", "report_year", "report_source_code",
                     F.col("reporter_occupation_code").alias("reporter_occupation"),
                     "date_received", "reporting_lag_days")
    p = (primary.where(F.col("mdr_report_key").isNotNull())
         .select("mdr_report_key", "brand_name", "generic_name", "product_code", "device_class",
                 "medical_specialty", F.col("device_manufacturer_name").alias("manufacturer_name")))
    s = patients_primary.where(F.col("mdr_report_key").isNotNull())
    return (left_join_on_key(f, [p, s], spread_by=["event_type", "date_received"])
            .select("mdr_report_key", "event_type", "report_year", "report_source_code",
                    "reporter_occupation", "date_received", "reporting_lag_days", "brand_name",
                    "generic_name", "product_code", "device_class", "medical_specialty",
                    "manufacturer_name", "patient_sex"))


PROBLEM_STAR_DIMENSIONS = ["event_type", "report_year", "product_code", "brand_name", "manufacturer_name", "patient_sex"]


def problem_star(problems: DataFrame, star: DataFrame, dimensions: list[str] | None = None) -> DataFrame:
    """One row per listed problem with its report's dimensions (kept once when unmatched).

    ``dimensions`` may name any columns of the event star, for measures by those.
    """
    names = PROBLEM_STAR_DIMENSIONS if dimensions is None else dimensions
    s = star.where(F.col("mdr_report_key").isNotNull()).select("mdr_report_key", *names)
    return left_join_on_key(problems.select("mdr_report_key", "device_problem"), [s], spread_by=["device_problem"])


class Curated:
    """The curated tables of one raw store, built lazily and shared by the operators."""

    def __init__(self, raw: DataFrame):
        self.raw = raw
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def facts(self) -> DataFrame:
        return self._get("facts", lambda: fact_adverse_event(self.raw))

    @property
    def devices(self) -> DataFrame:
        return self._get("devices", lambda: dim_device(self.raw))

    @property
    def narratives(self) -> DataFrame:
        return self._get("narratives", lambda: event_narrative(self.raw))

    @property
    def patients(self) -> DataFrame:
        return self._get("patients", lambda: patient_outcome(self.raw))

    @property
    def problems(self) -> DataFrame:
        return self._get("problems", lambda: bridge_device_problem(self.raw))

    def devices_with(self, columns: list[str]) -> DataFrame:
        """Device rows with only the named columns, so the scan reads only those fields."""
        return dim_device(self.raw, columns)

    @property
    def primary_device(self) -> DataFrame:
        return self._get("primary_device", lambda: device_primary(self.devices_with(PRIMARY_ORDER)))

    @property
    def primary_patient(self) -> DataFrame:
        return self._get("primary_patient", lambda: patient_primary(self.patients))

    @property
    def enriched(self) -> DataFrame:
        return self._get("enriched", lambda: narrative_enriched(self.narratives, self.facts,
                                                                self.primary_device))

    @property
    def corpus(self) -> DataFrame:
        return self._get("corpus", lambda: search_corpus(self.narratives, self.facts, self.primary_device))

    @property
    def star(self) -> DataFrame:
        return self._get("star", lambda: event_star(self.facts, self.primary_device, self.primary_patient))

    @property
    def problem_star(self) -> DataFrame:
        return self._get("problem_star", lambda: problem_star(self.problems, self.star))
