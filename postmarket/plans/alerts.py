"""The weekly sync with alerts: what it brings that standing search requests wait for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postmarket.operators.alerts import asked_terms_only, matching_rows, new_matches
from postmarket.operators.curate import Curated, search_corpus, searchable_segments
from postmarket.operators.ranking import computed_once
from postmarket.plans.index import SearchIndexStore
from postmarket.plans.ingest import IngestPaths, read_raw, run_ingest


def sync_with_alerts(spark: SparkSession, paths: IngestPaths, index: SearchIndexStore, entries: DataFrame, staged: DataFrame,
                     requests: DataFrame) -> DataFrame:
    """Syncs the store and its search index, and returns the narratives that newly match each request.

    The matches of the old store are kept before it changes. Run again on the synced store, it gives no rows.
    """
    def matches(c: Curated) -> DataFrame:
        return matching_rows(search_corpus(asked_terms_only(c.narratives, requests), c.facts, c.primary_device), requests)

    before = computed_once(matches(Curated(read_raw(spark, paths.store))))
    published = run_ingest(spark, paths, entries, staged, mode="SYNC").published
    now = Curated(read_raw(spark, paths.store))
    index.refresh(searchable_segments(now.narratives), published)
    return new_matches(before, matches(now))
