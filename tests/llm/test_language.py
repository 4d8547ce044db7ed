"""Tests for language identification against a reference n-gram rank-order classifier."""

import zlib
from collections import Counter
from itertools import groupby

import pytest

from cohortlab.llm import language, queries
from tests.checks import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    copy_corpus_with_transform,
    make_documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)

TRAINING_TEXTS = {
    "en": "The quick brown fox jumps over the lazy dog, and then the other one.",
    "de": "Der schnelle braune Fuchs springt über den müden Hund und die Katze.",
    "el": "Η γρήγορη καφέ αλεπού πηδά πάνω από τον σκύλο.",
    "xx": generate_text(300),
}


def reference_profile(text: str | None, size: int) -> list[str]:
    runs = groupby((text or "").lower(), str.isalpha)
    words = [f" {''.join(run)} " for is_letter, run in runs if is_letter]
    counts = Counter(
        word[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda gram: (-counts[gram], len(gram), gram))[:size]


def reference_identify(text: str | None, size: int, top_k: int) -> tuple[str, float]:
    if not (profile := reference_profile(text, top_k)):
        return "und", 0.0

    def rank_distance(lang: str) -> int:
        ranks = {
            gram: rank
            for rank, gram in enumerate(reference_profile(TRAINING_TEXTS[lang], size))
        }
        return sum(
            abs(ranks[gram] - i) if gram in ranks else size
            for i, gram in enumerate(profile)
        )

    best_lang = min(sorted(TRAINING_TEXTS), key=rank_distance)
    return best_lang, pytest.approx(
        1 - rank_distance(best_lang) / (size * len(profile))
    )


def collect_language_predictions(docs, model, **options) -> list[tuple]:
    result = model.identify(docs, **options)
    return [
        row[1:]
        for row in collect_sorted(result, "doc_id", "found.language", "found.score")
    ]


def test_predictions_and_scores_match_reference(spark):
    train_rows = [(None, text, lang) for lang, text in TRAINING_TEXTS.items()]
    ignored_rows = [(1, "unlabelled", None), (2, None, "en"), (3, "42", "digits")]
    train_df = make_documents(spark, train_rows * 2 + ignored_rows, ", lang string")
    model = language.fit_language_model(
        with_conflicting_columns(train_df, "language gram count rank"), size=90
    )
    long_text = "the dog " * 2_000 + generate_text(80_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "über die Hunde",
        "then the FOX",
        "ο σκύλος",
        "漢字",
        long_text,
    ]
    predictions = collect_language_predictions(
        make_documents(spark, enumerate(texts)), model, top=40
    )
    assert predictions == [reference_identify(text, 90, 40) for text in texts]
    assert [lang for lang, _ in predictions[-5:]] == ["de", "en", "el", "de", "xx"]


def test_predicts_undetermined_without_training_data(spark):
    model = language.fit_language_model(make_documents(spark, [], ", lang string"))
    assert collect_language_predictions(
        make_documents(spark, [(1, "some words")]), model
    ) == [("und", 0.0)]


def test_distinguishes_languages_across_multiple_batches(spark):
    num_labels = 2 * language.LANGUAGES_PER_BATCH + 1
    rows = [(n, chr(0x4E00 + n) * 3, f"l{n:04}") for n in range(num_labels)]
    rows += [
        (num_labels, rows[5][1], "tie"),
        (num_labels + 1, "unknown", None),
        (num_labels + 2, "", None),
    ]
    docs = make_documents(spark, rows, ", lang string")
    predictions = collect_language_predictions(docs, language.fit_language_model(docs))
    assert predictions[:num_labels] == [(label, 1.0) for *_, label in rows[:num_labels]]
    assert predictions[num_labels:] == [("l0005", 1.0), ("l0000", 0.0), ("und", 0.0)]


def test_held_out_labels_do_not_leak_into_predictions(spark, corpus_dir, tmp_path):
    def relabel(doc: dict) -> dict:
        return (
            doc | {"lang": "xx"} if zlib.crc32(b"%d" % doc["doc_id"]) % 4 == 2 else doc
        )

    folders = (
        corpus_dir,
        copy_corpus_with_transform(corpus_dir, tmp_path, "documents", relabel),
    )
    before, after = (
        collect_sorted(queries.language_predictions(spark, folder))
        for folder in folders
    )
    assert before == after


def test_job_predicts_held_out_languages_accurately(spark, corpus_dir):
    predictions = {
        row.doc_id: row
        for row in queries.language_predictions(spark, corpus_dir).collect()
    }
    docs = read_table_rows(corpus_dir)
    assert len(predictions) == len(docs) and all(
        0 <= row.score <= 1 for row in predictions.values()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % n) % 4 == 2)
        for n, row in predictions.items()
    )
    ids_with_letters = {
        doc["doc_id"] for doc in docs if any(map(str.isalpha, doc["text"] or ""))
    }
    assert {
        n for n, row in predictions.items() if row.lang_pred != "und"
    } == ids_with_letters
    labels = {
        doc["doc_id"]: doc["lang"] for doc in docs if doc["doc_id"] in ids_with_letters
    }
    correct = [
        predictions[n].lang_pred == lang
        for n, lang in labels.items()
        if lang and predictions[n].held_out
    ]
    assert sum(correct) > 0.95 * len(correct)
