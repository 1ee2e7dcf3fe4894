"""Score text quality with a sparse rule ensemble trained on text statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from pricelever.llm.rule_ensemble import RuleEnsemble, fit_rules
from pricelever.llm.text_statistics import STATISTIC_NAMES, text_statistics
from pricelever.workspace import materialize

MAX_TRAINING_ROWS = 50_000


def _sample_by_hash(labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample the rows with the smallest `doc_id` hashes. A loose prefilter keeps the final single-task sort small."""
    labels = materialize(labels)
    id_hash = xxhash64("doc_id")
    fraction = (2 * max_rows + 100) / max(labels.count(), 1)
    return (
        labels.filter(id_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(id_hash, "doc_id")
        .limit(max_rows)
    )


def fit(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> RuleEnsemble:
    """Train a model to predict the `quality` label (0 or 1) from at most `max_rows` documents, sampled by id hash.

    Only the sampled labels are broadcast, and only the sample's statistics are collected to the driver. Null ids are
    ignored, as are labels that are null, invalid or have no matching document. Duplicate ids use their lowest label
    and the text with the most words. Printing the model lists its rules.
    """
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").cast("double").alias("label"))
    )
    sample = _sample_by_hash(
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi"),
        max_rows,
    )
    train_data = (
        docs.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .withColumn("statistics", text_statistics(col("text")))
        .groupBy("doc_id", "label")
        .agg(F.max("statistics").alias("statistics"))
        .select("doc_id", "label", "statistics.*")
        .toArrow()
        .sort_by("doc_id")
    )
    return fit_rules(
        {name: train_data[name].to_numpy() for name in STATISTIC_NAMES},
        train_data["label"].to_numpy(),
    )


def score(text: Column, model: RuleEnsemble) -> Column:
    """Return the probability that the full text is of good quality. Null text is scored as an empty string."""
    return model.probability(text_statistics(text))
