"""Test language identification: held-out accuracy and Bloom filter scoring."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import documents, make_edge_case_documents, generate_text
from tests.samples import count_values, records
from trailhouse.llm import runs
from trailhouse.llm.language import (
    LanguageFilters,
    identify_languages,
    train_language_filters,
)


def test_held_out_accuracy_exceeds_99_percent(spark, large):
    docs = runs.read_table(spark, large, "documents")
    predictions_df = runs.language_id(spark, large).join(docs, "doc_id")
    counts = count_values(predictions_df, "held_out", "lang = lang_pred")
    n_held_out = counts[True, True] + counts[True, False]
    assert 0.18 < n_held_out / docs.count() < 0.22
    assert counts[True, True] / n_held_out > 0.99


def test_held_out_labels_do_not_leak_into_training(spark, typical, tmp_path):
    docs = runs.read_table(spark, typical, "documents")
    mislabel_expr = "if(crc32(string(doc_id)) % 5 = 0, 'xx', lang) AS lang"
    docs.selectExpr("doc_id", "text", mislabel_expr).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    results = [
        runs.language_id(spark, data_dir) for data_dir in (typical, str(tmp_path))
    ]
    assert sorted(results[0].collect()) == sorted(results[1].collect())


def test_supports_more_than_eight_languages_and_non_latin_scripts(spark):
    alphabets = "abc def ghi jkl mno pqr stu vwx αβγ абв 日本語 אבג".split()
    rows = [
        (10 * i + n, generate_text(n, 40, " ".join(letters)), letters)
        for i, letters in enumerate(alphabets)
        for n in range(10)
    ]
    docs = documents(spark, *rows)
    filters = train_language_filters(
        docs.filter("doc_id % 10 > 1"), texts_per_language=6
    )
    predictions_df = identify_languages(docs, filters).join(docs, "doc_id")
    assert count_values(predictions_df, "lang = lang_pred AND score > 0.5") == {
        True: len(rows)
    }


def test_returns_valid_prediction_for_every_edge_case_row(spark):
    docs = make_edge_case_documents(spark)
    predictions = records(identify_languages(docs, train_language_filters(docs)))
    for row, prediction in zip(records(docs), predictions, strict=True):
        if any(map(str.isalpha, row["text"] or "")):
            assert (
                prediction["lang_pred"] in ("en", "fr", "de")
                and 0 <= prediction["score"] <= 1
            )
        else:
            assert (prediction["lang_pred"], prediction["score"]) == ("und", 0)


def test_predicts_most_common_language_for_unseen_letters_and_und_when_untrained(spark):
    train_df = documents(
        spark, (1, "aaa", "rare"), (2, "bbb", "usual"), (3, "bb", "usual")
    )
    docs = documents(spark, (4, "жж"), (5, "12 + 3 ²"))
    predictions_df = identify_languages(docs, train_language_filters(train_df))
    assert count_values(predictions_df, "doc_id", "lang_pred") == {
        (4, "usual"): 1,
        (5, "und"): 1,
    }
    untrained_predictions_df = identify_languages(
        docs, train_language_filters(documents(spark))
    )
    assert count_values(untrained_predictions_df, "lang_pred") == {"und": 2}


def test_coverage_corrects_for_false_positives_in_saturated_bloom_filter():
    is_set = np.random.default_rng(0).random((1, 1 << 20)) < 0.8
    filters = LanguageFilters(["crowded"], is_set.astype(np.uint8), np.array([0.8**3]))
    text = generate_text(1, 20_000, " ".join(map(chr, range(0x4E00, 0x5E00))))
    assert filters.coverage(pa.array([text]))[0, 0] == pytest.approx(0, abs=0.02)


def test_batch_scores_match_individual_scores(spark):
    filters = train_language_filters(documents(spark, (1, generate_text(1, 500))))
    texts = ["", generate_text(2, 9000), "an", "...", generate_text(3)]
    individual_scores = [filters.coverage(pa.array([text]))[0, 0] for text in texts]
    assert filters.coverage(pa.array(texts))[:, 0].tolist() == individual_scores
