"""Test language span detection, and check Viterbi decoding against brute force."""

import random
import unicodedata
from itertools import groupby, product
from operator import itemgetter

import numpy as np
import pytest

from halfstar.llm.language import UNDETERMINED, fit_language_model, viterbi
from halfstar.llm.queries import document_languages
from halfstar.llm.scripts import SCRIPTS
from halfstar.llm.texts import WORD_BOUNDARY, hash_word_ngrams
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, generate_text, read_rows

LABELLED_SCHEMA = "text STRING, lang STRING"
# Three synthetic languages: two in Latin script and one in Cyrillic.
SYLLABLES = {
    "aa": "ta ko mi ne su ra",
    "bb": "sch ung ber eit würf",
    "cc": "да не мо ско ви",
}


def generate_language_text(lang, seed, n_words):
    return generate_text(seed, n_words, SYLLABLES[lang])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_language_text(lang, seed, 200), lang)
        for lang in SYLLABLES
        for seed in range(5)
    ]
    edge_cases = [
        (None, "aa"),
        ("", "aa"),
        (generate_language_text("cc", 9, 500), None),
    ]
    return fit_language_model(documents(spark, rows + edge_cases, LABELLED_SCHEMA))


def predict_languages(spark, model, texts):
    rows = model.transform(documents(spark, list(enumerate(texts)))).collect()
    return sorted(rows, key=lambda row: row.doc_id)


def test_viterbi_finds_optimal_path_for_each_text():
    rng = np.random.default_rng(0)
    lengths = np.array([4, 0, 7, 1, 7, 2, 0])
    scores = -rng.integers(0, 5, (3, lengths.sum())).astype(np.float32)
    scores[1, ::3] = -np.inf

    def score_path(emissions, path):
        return emissions[path, np.arange(len(path))].sum() - 2 * np.count_nonzero(
            np.diff(path)
        )

    boundaries = np.cumsum(lengths)[:-1]
    paths = np.split(viterbi(scores, lengths, 2), boundaries)
    for emissions, path in zip(np.hsplit(scores, boundaries), paths, strict=True):
        all_paths = product(range(3), repeat=len(path))
        assert score_path(emissions, path) == max(
            score_path(emissions, np.array(other, int)) for other in all_paths
        )


def test_splits_multilingual_text_at_language_boundaries(spark, model):
    parts = [
        ("bb", generate_language_text("bb", 20, 12)),
        ("aa", generate_language_text("aa", 21, 60)),
        ("cc", "Скови"),
    ]
    text = "🙂 " + ". ".join(part for _, part in parts) + "!"
    (row,) = predict_languages(spark, model, [text])
    assert [(span.lang, text[span.start : span.end]) for span in row.spans] == parts
    letter_counts = [sum(map(str.isalpha, part)) for _, part in parts]
    assert (row.lang_pred, row.score) == (
        "aa",
        pytest.approx(letter_counts[1] / sum(letter_counts)),
    )


def test_single_foreign_word_or_unknown_script_does_not_start_new_span(spark, model):
    context = generate_language_text("aa", 30, 10)
    texts = [
        f"{context} schungber {context}",
        f"{context} 漢字 ελλάς {context}",
        "漢字",
    ]
    rows = predict_languages(spark, model, texts)
    assert [[span.lang for span in row.spans] for row in rows] == [["aa"]] * 3
    assert rows[2].score == pytest.approx(1 / 3)


def test_only_texts_without_letters_are_undetermined(spark, model):
    for row in predict_languages(
        spark, model, [text for _, text in EDGE_CASE_DOCUMENTS]
    ):
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (SYLLABLES if has_letter else [UNDETERMINED])
        assert 0 < row.score <= 1 if has_letter else (row.score, row.spans) == (0, [])
    assert [row.lang_pred for row in predict_languages(spark, model, [None])] == [
        UNDETERMINED
    ]
    assert predict_languages(spark, model, []) == []


# Hindi, Thai and NFD-normalized Vietnamese, whose words contain combining marks.
COMBINING_MARK_TEXTS = {
    "hi": "मुझे हिन्दी में किताबें पढ़ना पसंद हैं",
    "th": "ฉันชอบอ่านหนังสือ ที่นี่",
    "vi": unicodedata.normalize("NFD", "tiếng việt rất thú vị"),
}


def reference_spans(model, text, penalty=12.0):
    """Tokenize by Unicode category, then run a naive Viterbi that stores one full path per language."""
    words = []
    for position, character in enumerate(text):
        script = unicodedata.name(character).split()[0]
        category = unicodedata.category(character)[0]
        is_adjacent = words and words[-1][1] == position
        if is_adjacent and (
            category == "M" or category == "L" and script == words[-1][2]
        ):
            words[-1][1] += 1
        elif category == "L":
            words.append([position, position + 1, script])
    paths = [(0.0, [])]
    for start, end, script in words:
        code_points = np.array([*map(ord, text[start:end].lower()), WORD_BOUNDARY])
        buckets = np.concatenate(list(hash_word_ngrams(code_points, (1, 2, 4)))) >> 47
        scores = model.log_probabilities[:, buckets].sum(axis=1) / 3
        candidates = np.flatnonzero(model.uses_script[:, SCRIPTS.index(script.title())])
        scores = np.maximum(scores - scores[candidates].max(), -penalty)
        paths = [
            max(
                (
                    total + scores[i] - penalty * (path[-1:] != [i]),
                    path[-1:] == [i],
                    [*path, i],
                )
                for total, path in paths
            )[::2]
            for i in candidates
        ]
    labels = zip(max(paths, key=itemgetter(0))[1], words, strict=True)
    runs = [
        (label, [word for _, word in run])
        for label, run in groupby(labels, itemgetter(0))
    ]
    return [(run[0][0], run[-1][1], model.languages[label]) for label, run in runs]


def test_words_include_combining_marks_and_spans_match_reference(spark):
    rows = [(generate_language_text(lang, 0, 500), lang) for lang in SYLLABLES]
    rows += [(f"{text} " * 20, lang) for lang, text in COMBINING_MARK_TEXTS.items()]
    model = fit_language_model(documents(spark, rows, LABELLED_SCHEMA))
    context = generate_language_text("aa", 1, 9)
    texts = [
        f"\u0301{context}, {text} \u0301 {context}"
        for text in COMBINING_MARK_TEXTS.values()
    ]
    for row, part in zip(
        predict_languages(spark, model, texts),
        COMBINING_MARK_TEXTS.items(),
        strict=True,
    ):
        spans = [(span.lang, row.text[span.start : span.end]) for span in row.spans]
        assert spans == [("aa", context), part, ("aa", context)]

    rng = random.Random(0)
    parts = [
        *COMBINING_MARK_TEXTS.values(),
        *(generate_language_text(lang, n, n) for lang in SYLLABLES for n in (7, 9, 15)),
    ]
    texts = [
        rng.choice([" ", "! ", "2"]).join(rng.choices(parts, k=6)) for _ in range(30)
    ]
    assert [row.spans for row in predict_languages(spark, model, texts)] == [
        reference_spans(model, text) for text in texts
    ]


def test_letter_count_tie_prefers_more_frequent_language(spark):
    rows = [("да", "cc"), ("да", "cc"), ("ta", "aa")]
    model = fit_language_model(documents(spark, rows, LABELLED_SCHEMA))
    assert [
        row.lang_pred for row in predict_languages(spark, model, ["ta да", "да ta"])
    ] == ["cc", "cc"]


def test_fit_allows_empty_input_and_rejects_too_many_languages(spark):
    empty_model = fit_language_model(documents(spark, [], LABELLED_SCHEMA))
    assert predict_languages(spark, empty_model, ["word"])[0].lang_pred == UNDETERMINED
    with pytest.raises(ValueError, match="more than 1"):
        fit_language_model(
            documents(spark, [("a", "aa"), ("b", "bb")], LABELLED_SCHEMA),
            max_languages=1,
        )


def test_accuracy_on_held_out_sample_documents(spark, medium_dir):
    lang_by_doc_id = dict(read_rows(medium_dir, "documents", "doc_id", "lang"))
    rows = document_languages(spark, medium_dir).filter("held_out").collect()
    assert (
        np.mean([row.lang_pred == lang_by_doc_id[row.doc_id] for row in rows]) >= 0.98
    )
