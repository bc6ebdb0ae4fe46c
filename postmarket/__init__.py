"""Spark-native analytics over medical-device adverse-event reports.

The package loads published report archives into a raw store, curates the nested
reports into a typed star schema, and offers grain-safe safety metrics, trend and
peer analyses, narrative search with citations, failure-mode and severity
classification, profiling and data-quality checks.

Every operator is a function from DataFrames to a DataFrame, so Catalyst plans the
whole query. Results are counts of reports: they cannot show incidence or cause and
are not meant for patient-care decisions.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to executors whole, so a cluster needs no copy of it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NOTICE = (
    "Counts of adverse-event reports cannot show rates, incidence or cause; "
    "reports may be incomplete, duplicated or unverified. Not for patient-care decisions."
)
