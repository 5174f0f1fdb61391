"""License notice detection using a paragraph classifier and template matching.

Logistic regression on word unigrams and bigrams assigns each paragraph a license family or the
unknown class. A prediction is confirmed if the paragraph also contains most of the n-grams in one
of that family's templates.

Detection uses only built-in Spark functions. N-grams are joined to the broadcast model, whose size
is capped, so only each paragraph's feature ids are shuffled.
"""

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_max,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    exp,
    explode,
    inline_outer,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    stack,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from wattline.llm.frames import create_literal_df
from wattline.llm.license_model import fit_calibrated
from wattline.llm.license_notices import (
    UNKNOWN,
    generate_labelled_paragraphs,
    templates,
)

# A blank line, or a line break after a sentence; the lines of a wrapped sentence stay together.
_PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\n|[.!?]\r\n)|[ \t\r]*+\n)\s*"
# N-grams made up only of these words, single letters and numbers are frequent and uninformative.
_STOP_WORDS = frozenset(
    "an and are as at be by can for from in into is it may no not of on or that the this to was"
    " with you".split()
)


@dataclass(frozen=True)
class LicenseModel:
    """A trained license classifier and its notice templates.

    ``weights`` has a row per n-gram and a column per family. Each template lists n-gram ids.
    """

    families: list[str]
    ngrams: list[str]
    weights: np.ndarray
    intercepts: np.ndarray
    templates: dict[str, list[list[int]]]


def train_license_model(
    spark: SparkSession,
    notices: Sequence[tuple[str, str]] | None = None,
    examples: DataFrame | None = None,
    max_examples: int = 20_000,
    max_ngrams: int = 20_000,
) -> LicenseModel:
    """Train the classifier on augmented ``notices``, given as (family, template) pairs.

    Uses the built-in notices by default. ``examples`` adds labelled paragraphs (``family``,
    ``text``; a null family means unknown). At most ``max_examples`` paragraphs are sampled by
    hash. The vocabulary contains the template n-grams and at most ``max_ngrams`` others.
    """
    notices = notices or templates()
    labelled_df = _create_paragraph_df(spark, generate_labelled_paragraphs(notices))
    if examples is not None:
        labelled_df = labelled_df.union(
            examples.select(coalesce("family", lit(UNKNOWN)), "text")
        )
    samples = _collect_ngram_sets(labelled_df, max_examples)
    template_sets = _collect_ngram_sets(
        _create_paragraph_df(spark, notices), len(notices)
    )

    template_ngrams = {ngram for _, ngrams in template_sets for ngram in ngrams}
    ngram_counts = Counter(
        ngram
        for _, ngrams in samples
        for ngram in ngrams
        if ngram not in template_ngrams
    )
    vocabulary = [
        *sorted(template_ngrams),
        *(ngram for ngram, _ in ngram_counts.most_common(max_ngrams)),
    ]
    ngram_to_id = {ngram: i for i, ngram in enumerate(vocabulary)}
    families = [UNKNOWN, *sorted({family for family, _ in samples} - {UNKNOWN})]

    def encode_ngrams(ngrams: list[str]) -> list[int]:
        return [ngram_to_id[ngram] for ngram in ngrams if ngram in ngram_to_id]

    labels = np.array([families.index(family) for family, _ in samples])
    features = [encode_ngrams(ngrams) for _, ngrams in samples]
    weights, intercepts = fit_calibrated(
        features, labels, len(vocabulary), len(families)
    )
    templates_by_family = {
        f: [encode_ngrams(ngrams) for label, ngrams in template_sets if label == f]
        for f in families
    }
    selected_ids = [
        i
        for i in range(len(vocabulary))
        if i < len(template_ngrams) or weights[i].any()
    ]
    ngrams = [vocabulary[i] for i in selected_ids]
    return LicenseModel(
        families, ngrams, weights[selected_ids], intercepts, templates_by_family
    )


def detect_license_paragraphs(
    docs: DataFrame,
    model: LicenseModel,
    max_unknown_prob: float = 0.5,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Return the paragraphs whose unknown-class probability is below ``max_unknown_prob``.

    Each row has the ``doc_id``, zero-based ``paragraph`` index, most likely ``family``, its
    ``probability``, ``template_similarity`` (the fraction of the closest template's n-grams found
    in the paragraph) and ``confirmed``. A paragraph with none of the model's n-grams is treated as
    unknown. Paragraphs from duplicate rows are deduplicated.
    """
    spark = docs.sparkSession
    key_cols = ["doc_id", "paragraph", "wording"]
    ngram_weights = zip(model.ngrams, model.weights.round(5).tolist())
    features_df = create_literal_df(
        spark,
        (
            {"feature": i, "ngram": ngram, "weights": row}
            for i, (ngram, row) in enumerate(ngram_weights)
        ),
        "feature int, ngram string, weights array<double>",
    )
    templates_df = create_literal_df(
        spark,
        (
            {"family": family, "templates": ngram_sets}
            for family, ngram_sets in model.templates.items()
        ),
        "family string, templates array<array<int>>",
    )
    paragraph_cols = posexplode(split("text", _PARAGRAPH_BREAK)).alias(
        "paragraph", "text"
    )
    paragraphs_df = docs.select("doc_id", paragraph_cols).withColumn(
        "wording", xxhash64("text")
    )
    logits = (
        F.sum(col("weights")[i]) + bias
        for i, bias in enumerate(model.intercepts.tolist())
    )
    scored_df = (
        _explode_ngrams(paragraphs_df, key_cols)
        .join(broadcast(features_df.select("ngram", "feature")), "ngram")
        .groupBy(key_cols)
        .agg(collect_set("feature").alias("found"))
        .select(*key_cols, explode("found").alias("feature"))
        .join(broadcast(features_df.select("feature", "weights")), "feature")
        .groupBy(key_cols)
        .agg(collect_list("feature").alias("found"), array(*logits).alias("logits"))
    )
    predictions_df = _with_prediction(scored_df, model.families).filter(
        col("unknown") < max_unknown_prob
    )

    def compute_containment(template: Column) -> Column:
        return try_divide(size(array_intersect(template, "found")), size(template))

    similarity = coalesce(
        array_max(transform("templates", compute_containment)), lit(0.0)
    )
    return (
        predictions_df.join(broadcast(templates_df), "family")
        .withColumn("template_similarity", similarity)
        .select("doc_id", "paragraph", "family", "probability", "template_similarity")
        .withColumn("confirmed", col("template_similarity") >= min_similarity)
    )


def aggregate_document_licenses(docs: DataFrame, paragraphs_df: DataFrame) -> DataFrame:
    """Aggregate the output of ``detect_license_paragraphs`` by ``doc_id``.

    Rows with the same id, including null, are treated as one document. ``licenses`` lists the
    confirmed families. ``license`` is the most likely one (ties go to the last alphabetically) with
    its ``probability`` and ``template_similarity``, or ``unknown`` with nulls. ``unconfirmed``
    counts the paragraphs that are classified as a notice but match no template.
    """
    is_confirmed = col("confirmed")
    best_match = F.max(
        when(is_confirmed, struct("probability", "family", "template_similarity"))
    )
    return (
        paragraphs_df.unionByName(docs.select("doc_id"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            coalesce(best_match["family"], lit(UNKNOWN)).alias("license"),
            sort_array(collect_set(when(is_confirmed, col("family")))).alias(
                "licenses"
            ),
            best_match["probability"].alias("probability"),
            best_match["template_similarity"].alias("template_similarity"),
            count_if(~is_confirmed).alias("unconfirmed"),
        )
    )


def _with_prediction(scored_df: DataFrame, families: list[str]) -> DataFrame:
    """Add the ``unknown`` softmax probability, the top known ``family`` and its ``probability``."""
    logits = [col("logits")[i] for i in range(len(families))]
    max_logit = array_max("logits")
    exp_sum = sum(exp(logit - max_logit) for logit in logits)
    candidates = zip(logits[1:], map(lit, families[1:]))
    best = array_max(
        array(*(struct(x.alias("logit"), f.alias("family")) for x, f in candidates))
    )
    return scored_df.withColumns(
        {
            "unknown": exp(logits[0] - max_logit) / exp_sum,
            "family": best["family"],
            "probability": F.round(exp(best["logit"] - max_logit) / exp_sum, 6),
        }
    )


def _explode_ngrams(paragraphs_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Explode ``text`` into one row per lowercase word unigram and bigram."""
    normalized_text = replace(lower("text"), lit("licenc"), lit("licens"))
    words = regexp_extract_all(normalized_text, lit(r"[\p{L}\p{N}]+"), 0)
    next_words = F.slice("words", 2, size("words")).alias("following")
    word_pairs = inline_outer(arrays_zip(col("words").alias("word"), next_words))
    ngrams = stack(lit(2), "word", concat("word", lit(" "), "following"))
    return (
        paragraphs_df.select(*key_cols, words.alias("words"))
        .select(*key_cols, word_pairs)
        .select(*key_cols, ngrams.alias("ngram"))
    )


def _collect_ngram_sets(
    labelled_df: DataFrame, limit: int
) -> list[tuple[str, list[str]]]:
    """Collect the family and informative n-grams of up to ``limit`` paragraphs, in hash order."""
    ranked_df = labelled_df.distinct().withColumn("rank", xxhash64("family", "text"))
    rows = (
        _explode_ngrams(ranked_df.orderBy("rank").limit(limit), ["rank", "family"])
        .groupBy("rank", "family")
        .agg(sort_array(collect_set("ngram")))
        .collect()
    )
    return [
        (family, list(filter(_is_informative, ngrams)))
        for _, family, ngrams in sorted(rows)
    ]


def _is_informative(ngram: str) -> bool:
    return any(
        len(w) > 1 and not w.isdigit() and w not in _STOP_WORDS for w in ngram.split()
    )


def _create_paragraph_df(
    spark: SparkSession, pairs: Iterable[tuple[str, str]]
) -> DataFrame:
    rows = ({"family": family, "text": text} for family, text in pairs)
    return create_literal_df(spark, rows, "family string, text string")
