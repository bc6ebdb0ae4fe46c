"""Ready-to-run corpus jobs: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from postmarket.llm import decontamination, html_text, language_id, lexical_ranking, mixing, secret_scan, simhash, token_files, toxicity, url_trust, vector_links, whitening
from postmarket.sources.tables import table_path

URL_RULES = [
    url_trust.UrlRule("org", "/", "allow"),
    url_trust.UrlRule("example.org", "/es/", "block"),
    url_trust.UrlRule("example.org", "/en/1", "block"),
    url_trust.UrlRule("com", "/fr/", "allow"),
    url_trust.UrlRule("com", "/de/", "block"),
]
#: Target shares of the training tokens: prose by language, and text of poor quality in any language.
MIXTURE = {"en": 0.46, "de": 0.15, "fr": 0.15, "es": 0.10, "poor": 0.14}
END_OF_TEXT = 2


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _fold(key: str, folds: int) -> Column:
    """A fixed fold of each row, by the crc32 of its key as text."""
    return F.crc32(F.col(key).cast("string")) % folds


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each crawled page's url may be used, with the rule that decides."""
    return url_trust.url_verdicts(_table(spark, tables_dir, "pages"), URL_RULES)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked at two bits or fewer."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"), words_per_shingle=3, max_bits=2)


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.ToxicityModel:
    """Trained on the labels outside fold 0 of 5."""
    return toxicity.train_toxicity(_table(spark, tables_dir, "documents"),
                                   _table(spark, tables_dir, "labels").filter(_fold("doc_id", 5) != 0))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document; fold 0 of 5 is held out of training."""
    score = toxicity.toxicity_score(F.col("text"), toxicity_model(spark, tables_dir))
    scored = _table(spark, tables_dir, "documents").select("doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; fold 2 of 4 is held out of training."""
    documents = _table(spark, tables_dir, "documents")
    held_out = _fold("doc_id", 4) == 2
    found = language_id.predicted_language(F.col("text"), language_id.train_profiles(documents.filter(~held_out)))
    return documents.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every page without its furniture."""
    return (_table(spark, tables_dir, "pages").select("page_id", "url", html_text.extracted_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the passage and where it matches."""
    return decontamination.contaminated(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def mixture_of(documents: DataFrame, labels: DataFrame) -> mixing.Mixture:
    """Rates for ``MIXTURE`` that keep every document at least once.

    The domain of a labelled document is its language, or ``poor`` where its quality is labelled 0.
    """
    domain = F.when(F.col("quality") == 0, "poor").otherwise(F.col("lang"))
    labelled = labels.select("doc_id", "quality").dropna().join(documents.select("doc_id", "lang"), "doc_id").select("doc_id", domain.alias("domain"))
    return mixing.mix(documents, mixing.train_domains(documents, labelled), MIXTURE, floor=1.0)


def mixing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document is used so that the corpus meets the target shares."""
    return mixture_of(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")).rates()


def token_files_of(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the documents' token files and list what they hold. The folder defaults to TOKENIZER_DIR."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_files.write_token_files(documents, tokenizer, END_OF_TEXT).documents()


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, size and checksum of every document in the token files written from the documents."""
    return token_files_of(_table(spark, tables_dir, "documents"))


def embedding_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings linked at a cosine of 0.95 or more."""
    return vector_links.vector_links(_table(spark, tables_dir, "embeddings"), least_cosine=0.95)


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its terms."""
    return lexical_ranking.search_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), k=10)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds keys, tokens and passwords, with counts and a digest of the plain patterns' finds."""
    documents = _table(spark, tables_dir, "documents")
    found = documents.select("doc_id", secret_scan.secret_spans(F.col("text"), secret_scan.word_bits(documents)).alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    plain = listed(F.filter("found", lambda s: s["kind"] != "guess"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(plain, 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on its 32 leading whitened components."""
    return whitening.whitened(_table(spark, tables_dir, "embeddings"), components=32)
