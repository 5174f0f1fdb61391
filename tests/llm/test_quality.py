import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from tests.build import make_df, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    documents,
    make_numbered_docs,
    prose,
)
from wattline.llm.frames import read_table
from wattline.llm.network import fit_temperature, fit_network
from wattline.llm.quality import (
    drop_low_quality,
    embed_texts,
    train_quality_model,
    with_quality_score,
)
from wattline.llm.queries import quality_scores


def spam(seed: int) -> str:
    """Generate deliberately corrupted text: symbol spam or a single repeated word."""
    return prose(seed).replace(" ", "$$$ ") if seed % 2 else f"{prose(seed, 1)} " * 100


TEXTS = [*map(prose, range(60)), *map(spam, range(60, 90))]
LABELS = [(n, int(n < 60)) for n in range(90)]


def labels(spark, rows):
    return make_df(spark, "doc_id bigint, quality int", rows)


@pytest.fixture(scope="module")
def model(spark):
    return train_quality_model(make_numbered_docs(spark, TEXTS), labels(spark, LABELS))


def test_network_learns_nonlinear_boundary_and_is_calibrated():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(8_000, 2))
    true_probs = 1 / (1 + np.exp(-4 * features[:, 0] * features[:, 1]))
    targets = (rng.random(8_000) < true_probs).astype(int)
    network = fit_network(features[:6_000], targets[:6_000], hidden_units=16, seed=0)
    assert (
        np.abs(network.probabilities(features[6_000:]) - true_probs[6_000:]).mean()
        < 0.06
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    targets = (rng.random(20_000) < 1 / (1 + np.exp(-logits))).astype(int)
    assert fit_temperature(3 * logits, targets) == pytest.approx(3, rel=0.08)


def test_words_in_same_context_have_similar_embeddings(spark):
    texts = [
        "we feed cats every day",
        "we feed dogs every day",
        "prices of coal fell again",
    ]
    vectors = train_quality_model(
        make_numbered_docs(spark, texts), labels(spark, LABELS)
    ).word_vectors
    cats, dogs, coal = embed_texts([b"cats", b"dogs", b"coal"], vectors)
    assert cats @ dogs > cats @ coal + 0.5


def test_drops_unseen_spam_and_preserves_other_rows(spark, model):
    rows = [
        (1, prose(100)),
        (1, prose(100)),
        (None, prose(101)),
        (2, spam(102)),
        (3, spam(103)),
    ]
    docs = documents(spark, rows).withColumn("score", lit("mine"))
    assert collect_sorted(drop_low_quality(docs, model)) == [
        (*rows[n], "mine") for n in (2, 0, 1)
    ]


def test_end_of_long_text_affects_prediction(spark, model):
    prefix = prose(200, 5_000)
    suffix = prose(201, 60_000)
    docs = make_numbered_docs(
        spark, [f"{prefix} {suffix}", f"{prefix} {suffix.replace(' ', '$$$ ')}"]
    )
    assert collect_column_by_id(with_quality_score(docs, model), "predicted") == [1, 0]


def test_scores_edge_case_texts_and_treats_null_as_empty(spark, model):
    scores = collect_column_by_id(
        with_quality_score(make_numbered_docs(spark, EDGE_CASE_TEXTS), model), "score"
    )
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] == scores[2]
    assert with_quality_score(make_numbered_docs(spark, []), model).isEmpty()


def test_training_ignores_row_order_duplicates_and_invalid_labels(spark, model):
    docs = documents(
        spark, [*enumerate(TEXTS), (0, TEXTS[0]), (None, "x"), (99, "y")][::-1]
    )
    noisy_labels = labels(spark, [*LABELS, *LABELS, (None, 0), (99, None), (500, 0)])
    texts = [prose(300).encode(), spam(301).encode()]
    retrained_model = train_quality_model(docs.repartition(3), noisy_labels)
    assert retrained_model.scores(texts).tolist() == model.scores(texts).tolist()


def test_scores_fall_back_to_prior_when_a_class_is_missing(spark):
    docs = make_numbered_docs(spark, TEXTS)
    unlabelled_model = train_quality_model(docs, labels(spark, []))
    single_class_model = train_quality_model(
        docs, labels(spark, LABELS[:60]), max_examples=8
    )
    assert [
        *unlabelled_model.scores([b"a"]),
        *single_class_model.scores([b"a"]),
    ] == pytest.approx([0.5, 0.9])


def test_quality_job_is_accurate_on_held_out_documents(spark, sample):
    scored_df = quality_scores(spark, sample).join(
        read_table(spark, sample, "labels"), "doc_id"
    )
    is_correct = (col("predicted") == col("quality")).cast("int")
    (_, specificity), (_, recall) = collect_sorted(
        scored_df.filter("held_out").groupBy("quality").agg(avg(is_correct))
    )
    assert specificity >= 0.8
    assert recall >= 0.95
