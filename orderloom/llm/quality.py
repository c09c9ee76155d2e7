"""Quality classifier that rejects documents with high perplexity under a model of trusted text."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm import kneser_ney
from orderloom.llm.arrays import Batches
from orderloom.llm.bloom import broadcast_bloom_filter
from orderloom.llm.corpus import UNDETERMINED, document_key
from orderloom.llm.quantiles import Quantile, exact_quantiles
from orderloom.llm.runtime import passing_store, prepare_session, store
from orderloom.llm.words import WORD_PATTERN
from orderloom.operators.joins import lookup_join
from orderloom.operators.ranking import top_n


def classify_quality(
    documents: DataFrame,
    trusted_ids: DataFrame,
    order: int = 3,
    training_documents: int | None = None,
    quantile: float = 0.95,
    tolerance: float = 5.0,
) -> DataFrame:
    """Classify each row by the Kneser-Ney perplexity of its `text` under the model for its `lang`.

    Each language's model is trained on the distinct texts whose `doc_id` is in `trusted_ids`,
    optionally capped at `training_documents`. In-sample perplexity would be biased low, so training
    texts are split into two folds, each scored by a model trained on the other. A language's
    `threshold` is `tolerance` times the `quantile` of all its trusted documents' perplexities. A
    clean corpus therefore loses almost nothing, whereas a quantile of the corpus itself would always
    reject a fixed fraction. If either fold would be empty, the training texts are scored by the full
    model and do not contribute to the threshold. Quantiles are exact, and perplexities are rounded
    to single precision to mask differences caused by summation order.

    Returns `doc_id`, `lang`, `perplexity`, `threshold`, `kept`, a join `key`, and `tier`: the
    perplexity tercile among all the language's documents (`head`, `middle` or `tail`, low to high).
    A text without words has null perplexity and is rejected. A null language becomes `und`.
    Documents in a language with no model or threshold are kept. Rows that share a non-null id are
    scored as one text, but are all returned.
    """
    prepare_session(documents.sparkSession)
    texts = documents.select(
        "doc_id",
        "text",
        document_key("lang", "text"),
        F.coalesce("lang", F.lit(UNDETERMINED)).alias("lang"),
        F.xxhash64("lang", "text").alias("draw"),
    ).withColumn("unit", F.coalesce(F.col("doc_id").cast("bigint"), "draw"))
    trusted = trusted_ids.select("doc_id", F.lit(True).alias("is_trusted")).distinct()
    has_words = F.coalesce(F.col("text").rlike(WORD_PATTERN), F.lit(False))
    metadata = store(texts.withColumn("has_words", has_words).drop("text"))
    metadata = store(lookup_join(metadata, trusted, "doc_id"))

    eligible = metadata.filter(F.col("is_trusted") & F.col("has_words"))
    training_keys = store(eligible.select("lang", "draw").distinct())
    if training_documents is not None:
        training_keys = _sample_per_language(training_keys, training_documents)
    folds = _assign_folds(training_keys)

    scores = _train_and_score(texts, metadata, folds, order)
    scored = store(
        lookup_join(
            lookup_join(metadata, scores, "unit"), folds, "draw", origin=metadata
        )
    )
    is_held_out = F.col("is_learned").isNull() | F.col("fold").isNotNull()
    perplexity = (
        F.when(F.col("has_words"), F.col("perplexity")).cast("float").cast("double")
    )
    quantile_specs = {
        "usual": Quantile(quantile, F.col("is_trusted") & is_held_out),
        "head_end": Quantile(1 / 3, F.col("has_words")),
        "middle_end": Quantile(2 / 3, F.col("has_words")),
    }
    cutoffs = exact_quantiles(scored, "lang", perplexity, quantile_specs)
    cutoffs = cutoffs.withColumn("threshold", F.col("usual") * tolerance)
    tier = (
        F.when(perplexity <= F.col("head_end"), "head")
        .when(perplexity <= F.col("middle_end"), "middle")
        .when(perplexity.isNotNull(), "tail")
    )
    return lookup_join(scored, store(cutoffs), "lang").select(
        "doc_id",
        "lang",
        perplexity.alias("perplexity"),
        "threshold",
        F.coalesce(perplexity <= F.col("threshold"), "has_words").alias("kept"),
        tier.alias("tier"),
        "key",
    )


def _assign_folds(training_keys: DataFrame) -> DataFrame:
    """Assign each text hash (`draw`) to `fold` 0 or 1, or null if its language cannot fill both."""
    fold = F.pmod("draw", F.lit(2))
    languages = store(
        training_keys.groupBy("lang").agg((F.min(fold) < F.max(fold)).alias("has_both"))
    )
    return store(
        lookup_join(training_keys, languages, "lang").select(
            "draw",
            F.when(F.col("has_both"), fold).alias("fold"),
            F.lit(True).alias("is_learned"),
        )
    )


def _train_and_score(
    texts: DataFrame, metadata: DataFrame, folds: DataFrame, order: int
) -> DataFrame:
    """Train each language's full and per-fold models in one pass, then score all texts."""
    with passing_store() as store_model:
        with passing_store() as store_texts:
            training_texts = store_texts(_select_training_texts(texts, metadata, folds))
            model = kneser_ney.train(training_texts, order, folds=2, keep=store_model)
        return store(kneser_ney.compute_perplexities(texts, model, folds))


def _select_training_texts(
    texts: DataFrame, metadata: DataFrame, folds: DataFrame
) -> DataFrame:
    """Return the distinct texts in `folds`. A Bloom filter drops most others before the shuffle."""
    bloom_filter = broadcast_bloom_filter(folds.select("draw"))

    def prefilter_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(bloom_filter.value.may_hold(batch["draw"].to_numpy()))

    texts = texts.select("unit", "draw", "lang", "text")
    candidates = texts.mapInArrow(prefilter_batches, texts.schema)
    training_texts = lookup_join(candidates, folds, "draw", origin=metadata).filter(
        "is_learned"
    )
    return training_texts.select("lang", "fold", "text").distinct()


def _sample_per_language(texts: DataFrame, max_texts: int) -> DataFrame:
    """Sample up to `max_texts` text hashes (`draw`) per language, downsampling before ranking."""
    fractions = store(
        texts.groupBy("lang").agg((max_texts / F.count("*")).alias("share"))
    )
    sampled = lookup_join(texts, fractions, "lang").filter(
        F.col("draw") / 2.0**64 + 0.5 <= F.col("share")
    )
    return store(
        top_n(sampled, max_texts, ["draw"], per=["lang"]).select("lang", "draw")
    )
