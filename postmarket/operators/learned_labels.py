"""Failure modes and severities learned from the reviewers' labels alone.

A multinomial logistic regression reads each event description's words and word pairs, together
with what its report says of itself. Text and report lie in one raw row, so the corpus is labelled
where it is read, without a join; only keys and predicted labels are shuffled. The labels mean what
reviewers use them for: no word list or label name has a part in it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, NGram, SQLTransformer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmarket.operators.enrich import DESCRIPTION, held_out, latest_labels
from postmarket.operators.search import terms
from postmarket.plans.store import VersionedTable
from postmarket.schemas import LEARNED_LABELS

TARGETS = ("failure_mode", "severity_bucket")
#: Columns that words, pairs and report attributes are hashed to.
FEATURES = 1 << 16
#: Bits of the map that tells which segments may be labelled: 8 MB, however many labels there are.
MAP_BITS = 1 << 26


def described_segments(raw: DataFrame) -> DataFrame:
    """(mdr_text_key, words, facts) of every event description; ``_order`` tells copies of a segment apart.

    ``words`` are its terms, ``facts`` the report's event type, flags and listed problems as words of their own.
    """
    named = [F.concat(F.lit(f"{c}="), F.coalesce(c, F.lit("?"))) for c in ("event_type", "adverse_event_flag", "product_problem_flag")]
    problems = F.transform(F.coalesce("product_problems", F.array().cast("array<string>")), lambda p: F.concat(F.lit("problem="), F.coalesce(p, F.lit("?"))))
    t = F.col("t")
    return (raw.where(F.col("mdr_report_key").isNotNull())
            .select(F.concat(F.array(*named), problems).alias("facts"), F.explode("mdr_text").alias("t"))
            .where((t["text_type_code"] == DESCRIPTION) & t["text"].isNotNull() & t["mdr_text_key"].isNotNull())
            .select(t["mdr_text_key"].alias("mdr_text_key"), terms(t["text"]).alias("words"), "facts",
                    F.struct(F.xxhash64(t["text"]), F.xxhash64("facts")).alias("_order")))


def maybe_labelled(segments: DataFrame, labelled: DataFrame) -> DataFrame:
    """All segments whose ``mdr_text_key`` is in ``labelled``, and few others.

    Keys are looked up in a bit map of fixed size, which every task can hold, so other texts needn't travel to a join.
    """
    place = F.pmod(F.xxhash64("mdr_text_key"), F.lit(MAP_BITS)) + 1
    bits = (labelled.select(place.alias("_place")).groupBy(F.bitmap_bucket_number("_place").alias("_bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_bits")))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring(F.col("_bits"), F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (segments.withColumn("_bucket", F.bitmap_bucket_number(place)).join(F.broadcast(bits), "_bucket")
            .where(F.floor(byte / F.pow(F.lit(2), at % 8)) % 2 == 1).select(*segments.columns))


def _pipeline(target: str, labels: list[str]) -> Pipeline:
    return Pipeline(stages=[
        NGram(n=2, inputCol="words", outputCol="_pairs"),
        SQLTransformer(statement="SELECT *, concat(words, _pairs, facts) AS _all FROM __THIS__"),
        HashingTF(inputCol="_all", outputCol="_features", numFeatures=FEATURES, binary=True),
        StringIndexer(inputCol=target, outputCol="_target", stringOrderType="alphabetAsc", handleInvalid="skip"),
        LogisticRegression(featuresCol="_features", labelCol="_target", predictionCol="_predicted", family="multinomial",
                           maxIter=60, regParam=0.01, standardization=False),
        IndexToString(inputCol="_predicted", outputCol=f"predicted_{target}", labels=labels),
    ])


def train(examples: DataFrame, target: str) -> PipelineModel | str | None:
    """A model of ``target`` from labelled segments; the only label itself if there is one, None without any."""
    labels = sorted(r[0] for r in examples.where(F.col(target).isNotNull()).select(target).distinct().collect())
    if len(labels) < 2:
        return labels[0] if labels else None
    fitted = _pipeline(target, labels).fit(examples.where(F.col(target).isNotNull()))
    # The step that reads the true label is only for training.
    return PipelineModel([stage for stage in fitted.stages if "StringIndexer" not in type(stage).__name__])


def predicted(segments: DataFrame, target: str, model: PipelineModel | str | None) -> DataFrame:
    """``segments`` with a column ``predicted_<target>``."""
    if not isinstance(model, PipelineModel):
        return segments.withColumn(f"predicted_{target}", F.lit(model).cast("string"))
    return model.transform(segments).select(*segments.columns, f"predicted_{target}")


def enrich_corpus(raw: DataFrame, labels: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Labels every event description and replaces the enrichment table under ``root`` whole.

    Returns the table and, for each target, how many held-out segments reviewers labelled and on how many the model
    agrees (also written, beside the models). A segment's truth is its latest label. Copies of a segment count once;
    where they differ, the one with the smallest digest decides. Without labels to train on, predictions are null.
    """
    spark = raw.sparkSession
    segments = described_segments(raw)
    truth = latest_labels(labels, TARGETS[0]).join(latest_labels(labels, TARGETS[1]), "mdr_text_key")
    known = (maybe_labelled(segments, truth).join(truth, "mdr_text_key").groupBy("mdr_text_key", *TARGETS)
             .agg(F.min_by(F.struct("words", "facts"), "_order").alias("s")).select("mdr_text_key", *TARGETS, "s.*").checkpoint())
    examples = known.where(~held_out(F.col("mdr_text_key")))
    found = segments
    for target in TARGETS:
        model = train(examples, target)
        if isinstance(model, PipelineModel):
            model.write().overwrite().save(f"{root}/models/{target}")
        found = predicted(found, target, model)
    names = [f"predicted_{t}" for t in TARGETS]
    once = found.groupBy("mdr_text_key").agg(F.min_by(F.struct(*names), "_order").alias("p"))
    table = VersionedTable(spark, f"{root}/event_enrichment", LEARNED_LABELS, small=False)
    table.write(once.select("mdr_text_key", *[F.col("p")[n].alias(t) for n, t in zip(names, TARGETS)]))
    enriched = table.read()
    judged = truth.where(held_out(F.col("mdr_text_key"))).join(enriched.select("mdr_text_key", *[F.col(t).alias(f"_{t}") for t in TARGETS]), "mdr_text_key")
    agreement = judged.agg(F.count(F.lit(1)).alias("held_out"), *[F.count_if(F.col(t) == F.col(f"_{t}")).alias(f"{t}_agreed") for t in TARGETS])
    agreement.write.mode("append").parquet(f"{root}/agreement")
    return enriched, spark.read.parquet(f"{root}/agreement")
