"""Test that the toxicity classifier learns predictive features and scores every document."""

import os
import tracemalloc
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark import cloudpickle

from halfstar.llm.queries import toxicity_scores
from halfstar.llm.toxicity import NGRAM_SIZES, fit_toxicity_model, sample_labelled_texts
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, generate_text, read_rows
from tests.support import assert_same_rows

LABELLED_SCHEMA = "text STRING, toxic INT"


@pytest.fixture(scope="module")
def model(spark):
    # "grobnik" is an insult made up for this test.
    rows = [
        (generate_text(i, 40) + " grobnik" * (i % 5 == 0), int(i % 5 == 0))
        for i in range(200)
    ]
    edge_cases = [(None, 0), ("", 1), ("grobnik", None), rows[0]]
    return fit_toxicity_model(documents(spark, rows + edge_cases, LABELLED_SCHEMA))


def test_driver_does_not_hold_dense_bucket_arrays(spark, model):
    assert len(cloudpickle.dumps(model)) < 1024**2
    # "grobnik" is an insult made up for this test.
    labelled_df = documents(
        spark, [("grobnik", 1), ("kind words", 0)] * 30, LABELLED_SCHEMA
    )
    tracemalloc.start()
    try:
        assert len(fit_toxicity_model(labelled_df).buckets)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 8 * 1024**2


def test_sampling_resolves_conflicting_and_null_labels_and_respects_limit(spark):
    docs = documents(spark, [(1, "a"), (2, "b"), (3, "c"), (4, "d"), (None, "e")])
    labels = [(1, 0), (1, 1), (2, 0), (2, None), (3, None), (None, 1)]
    labels = documents(spark, labels, "doc_id BIGINT, toxic INT")
    assert_same_rows(sample_labelled_texts(docs, labels), [(1, "a", 1), (2, "b", 0)])
    assert sample_labelled_texts(docs, labels, max_labels=1).count() == 1


def test_features_are_scaled_by_log_count_ratios(spark):
    rows = [("ab", 1)] * 30 + [("ab", 0)] * 2 + [("cd", 0)] * 28
    fitted = fit_toxicity_model(
        documents(spark, rows, LABELLED_SCHEMA), sizes=[2], smoothing=2
    )
    expected = 3 * [np.log(1 / 29)] + 3 * [np.log(31 / 3)]
    assert sorted(fitted.features.ratios[fitted.buckets]) == pytest.approx(expected)


def reference_scores(rows, texts):
    """Score texts with a reference classifier fitted on unhashed n-grams by Newton's method."""

    def extract_ngrams(text):
        words = [f" {word} " for word in text.lower().split()]
        return [
            w[:end][-n:]
            for w in words
            for end in range(2, len(w) + 1)
            for n in NGRAM_SIZES
        ]

    counts = defaultdict(lambda: np.zeros(2))
    for text, label in rows:
        for ngram in set(extract_ngrams(text)):
            counts[ngram][label] += 1
    totals = sum(counts.values()) + 1
    class_shares = totals / totals.sum()
    significant_ngrams = [
        ngram
        for ngram, class_counts in counts.items()
        if 2
        * sum(
            n * np.log(n / class_counts.sum() / class_shares[i])
            for i, n in enumerate(class_counts)
            if n
        )
        >= 10
    ]

    def log_count_ratio(class_counts):
        clean, toxic = class_counts / class_shares + 0.5
        return np.log(toxic / clean)

    def featurize(text, leave_out_counts):
        ngrams = extract_ngrams(text)
        mean = np.mean(
            [log_count_ratio(counts[ngram] - leave_out_counts) for ngram in ngrams]
        )
        return [
            *(
                log_count_ratio(counts[ngram]) * (ngram in ngrams)
                for ngram in significant_ngrams
            ),
            mean,
            1,
        ]

    x = np.array([featurize(text, np.eye(2)[label]) for text, label in rows])
    y = np.array([label for _, label in rows])
    weights = np.zeros(x.shape[1])
    ridge = np.diag([5.0] * (len(weights) - 1) + [0.0])
    weighted_xt = x.T * (1 + y)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = weighted_xt @ (p - y) + ridge @ weights
        weights -= np.linalg.solve(weighted_xt * p * (1 - p) @ x + ridge, gradient)
    return 1 / (1 + np.exp(-np.array([featurize(text, 0) for text in texts]) @ weights))


def test_scores_match_reference_and_reflect_rare_ngrams(spark):
    # "grobnik" and "zulp" are made-up insults; "zulp" is too rare to pass feature selection.
    def make_text(i):
        return (
            generate_text(i, 6, "ta ko mi")
            + " Grobnik" * (i % 4 == 0)
            + " zulp" * (i % 60 == 7)
        )

    rows = [
        (make_text(i), int(i % 4 == 0 and i % 40 > 0 or i % 30 == 7))
        for i in range(120)
    ]
    texts = ["zulp", "unseen", *map(make_text, range(200, 220))]
    fitted = fit_toxicity_model(documents(spark, rows, LABELLED_SCHEMA))
    scored = fitted.transform(documents(spark, list(enumerate(texts)))).orderBy(
        "doc_id"
    )
    scores = [row.score for row in scored.collect()]
    assert (
        scores == pytest.approx(reference_scores(rows, texts), abs=2e-3)
        and scores[0] != scores[1]
    )


def test_hash_collisions_do_not_cause_false_positive_on_long_text(spark, model):
    text = generate_text(
        0, 600_000, " ".join(a + b for a in "cdfhjpqvwxyz" for b in "cdfhjpqvwxyz")
    )
    assert model.transform(documents(spark, [(1, text)])).first().predicted == 0


def test_detects_insult_when_inflected_or_at_end_of_long_text(spark, model):
    rows = [
        (1, "You GROBNIKS!"),
        (2, generate_text(0, 200_000) + " grobnik"),
        (3, generate_text(1000, 40)),
    ]
    scored = model.transform(documents(spark, rows)).select("doc_id", "predicted")
    assert dict(scored.collect()) == {1: 1, 2: 1, 3: 0}


def test_scores_edge_case_documents_and_preserves_extra_columns(spark, model):
    scored = model.transform(documents(spark, EDGE_CASE_DOCUMENTS)).collect()
    assert [(row.predicted, row.kept) for row in scored] == [(0, "extra")] * len(
        EDGE_CASE_DOCUMENTS
    )
    empty_text_score = 1 / (1 + np.exp(-model.intercept))
    assert [row.score for row in scored if not row.text] == pytest.approx(
        [empty_text_score] * 3
    )
    assert model.transform(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "rows, score",
    [([], 0.1), ([("fine", 0)] * 9, 0.01), ([("fine", 0), ("fine", 1)], 0.1)],
)
def test_falls_back_to_low_base_rate_without_training_signal(spark, rows, score):
    fitted = fit_toxicity_model(documents(spark, rows, LABELLED_SCHEMA))
    assert fitted.transform(
        documents(spark, [(1, "fine")])
    ).first().score == pytest.approx(score)


@pytest.mark.parametrize("scale, recall", [("sf0.01", 0.6), ("sf0.1", 0.9)])
def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, scale, recall):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    labels = dict(read_rows(data_dir, "labels", "doc_id", "toxic"))
    scored = toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in scored
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scored)
    held_out = [row for row in scored if row.held_out and row.doc_id in labels]
    predicted, actual = np.array(
        [(row.predicted, labels[row.doc_id]) for row in held_out], bool
    ).T
    assert predicted[actual].mean() >= recall and predicted[~actual].mean() <= 0.03
