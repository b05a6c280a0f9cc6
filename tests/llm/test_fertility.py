"""Test the quality rules against reference counts and labels. The texts are synthetic."""

import base64
import math
import random
from collections import Counter

import pyarrow as pa
import pytest
import sentencepiece

from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    row_multiset,
    split_words,
)
from tests.samples import count_values, records
from trailhouse.llm import runs
from trailhouse.llm.fertility import drop_low_quality, evaluate_quality
from trailhouse.llm.text_measures import measure_texts
from trailhouse.llm.vocabularies import resolve_vocabulary_path

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
ENGLISH = (
    "The harbour opened in spring after years of delay, and the first ships came in at dawn."
    " Traders and pilots watched from the quay, some of them for hours. By evening, when the tide"
    " turned, the town had sold out of bread and rope. Nobody could remember a busier day, although"
    " the oldest fishermen claimed that their parents had seen one."
)
RUSSIAN = (
    "Гавань открылась весной после долгих лет ожидания, и первые корабли вошли в неё на рассвете."
    " Торговцы и лоцманы смотрели с причала, некоторые стояли там часами. К вечеру, когда начался"
    " отлив, в городе закончились хлеб и верёвки. Никто не мог вспомнить более шумного дня, хотя"
    " самые старые рыбаки уверяли, что их родители видели и не такое."
)
SYLLABLES = " ".join(
    consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"
)


def generate_varied_text(seed):
    return generate_text(seed, syllables=SYLLABLES)


def generate_symbol_noise(seed):
    """Generate synthetic noisy text that stays within the thresholds for its script."""
    words = generate_varied_text(seed).split()
    return " ".join(word + ("$", "%", "&")[i % 3] for i, word in enumerate(words))


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_indices = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_indices),
        len(words) < 50 or 100 * len(repeated_indices) > 50 * len(words),
    )


def assert_counts_match_reference(docs, result_df):
    expected = Counter(
        (row["doc_id"], *reference_counts(row["text"])) for row in records(docs)
    )
    assert count_values(result_df, "doc_id", *COUNT_COLUMNS) == expected
    assert result_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_quality_rule_counts_match_reference(spark, typical):
    assert_counts_match_reference(
        runs.read_table(spark, typical, "documents"), runs.quality_rules(spark, typical)
    )


def test_edge_case_counts_match_reference_and_retained_rows_are_unchanged(spark):
    docs = make_edge_case_documents(spark).unionByName(
        documents(spark, *[(None, ENGLISH, None)] * 2), True
    )
    quality_df = evaluate_quality(docs)
    filtered_df = drop_low_quality(docs)
    assert_counts_match_reference(docs, quality_df)
    assert count_values(filtered_df, "doc_id") == count_values(
        quality_df.filter("kept"), "doc_id"
    )
    assert count_values(filtered_df, "text")[ENGLISH] == 2 and row_multiset(
        filtered_df
    ) <= row_multiset(docs)


def test_base_rules_require_fifty_words_and_at_most_half_repeated(spark):
    def make_text(n_distinct, n_repeated):
        return " ".join([*map(str, range(n_distinct)), *["again"] * n_repeated])

    docs = documents(
        spark,
        *enumerate(
            [make_text(49, 0), make_text(50, 0), make_text(30, 30), make_text(30, 31)]
        ),
    )
    assert set(
        count_values(evaluate_quality(docs).filter("base_failed"), "doc_id")
    ) == {0, 3}


def test_quality_results_match_held_out_labels(spark, large):
    labels_df = runs.read_table(spark, large, "labels")
    labelled_df = runs.quality_rules(spark, large).join(labels_df, "doc_id")
    confusion_matrix = count_values(
        labelled_df.filter("NOT base_failed"), "quality", "kept"
    )
    assert confusion_matrix[1, False] < 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.05 * confusion_matrix[0, False]


def test_script_thresholds_accept_prose_and_reject_noise(spark):
    rng = random.Random(0)
    reason_by_text = {
        ENGLISH: None,
        RUSSIAN: None,
        " | ".join(ENGLISH.split()): "low_token_entropy",
        " ".join(str(rng.random()) for _ in range(80)): "no_letters",
        " ".join(
            f"{word}{chr(0xE000 + n)}" for n, word in enumerate(ENGLISH.split())
        ): ("high_fallback_share"),
    }
    quality_df = evaluate_quality(documents(spark, *enumerate(reason_by_text))).orderBy(
        "doc_id"
    )
    assert [row.reason for row in quality_df.collect()] == list(reason_by_text.values())


def test_thresholds_are_learned_per_language_and_unaffected_by_duplicates(spark):
    rng = random.Random(0)

    def generate_base64_text():
        return " ".join(base64.b64encode(rng.randbytes(9)).decode() for _ in range(60))

    base64_text = generate_base64_text()
    words = ENGLISH.split()
    rows = [(1, " ".join(rng.sample(words, 55)), "en") for _ in range(30)]
    rows += [(2, base64_text, "en")] * 100 + [
        (3, generate_base64_text(), "base64") for _ in range(30)
    ]
    actual = count_values(evaluate_quality(documents(spark, *rows)), "doc_id", "reason")
    assert actual == {(1, None): 30, (2, "low_chars_per_token"): 100, (3, None): 30}


def test_rejects_noise_regardless_of_language_sample_size(spark):
    sizes = 1, 5, 19, 20, 500
    rows = [(size, generate_symbol_noise(0), f"of {size}") for size in sizes]
    rows += [
        (0, generate_varied_text(n), f"of {size}")
        for size in sizes
        for n in range(1, size)
    ]
    rejected_df = evaluate_quality(documents(spark, *rows)).filter("NOT kept")
    assert count_values(rejected_df, "doc_id") == Counter(sizes)


def test_keeps_rare_language_with_atypical_tokenisation_for_its_script(spark):
    rows = [
        (0, ENGLISH, "en"),
        *((n, generate_varied_text(n), "common") for n in range(1, 200)),
    ]
    assert count_values(evaluate_quality(documents(spark, *rows)), "kept") == {
        True: 200
    }


@pytest.mark.parametrize("kind", ["respaced", "edited", "unrelated"])
def test_language_thresholds_are_robust_to_noise_in_one_third_of_rows(spark, kind):
    rng = random.Random(0)

    # All three kinds of noise are synthetic.
    def generate_respaced(_):
        return "".join(
            char + " " * (rng.random() < 0.02) for char in generate_symbol_noise(0)
        )

    def generate_edited(seed):
        words = generate_symbol_noise(0).split()
        for i in rng.sample(range(len(words)), 4):
            words[i] = generate_symbol_noise(seed).split()[i]
        return " ".join(words)

    def generate_unrelated(seed):
        return " | ".join(generate_varied_text(seed).split())

    generate_noise = {
        "respaced": generate_respaced,
        "edited": generate_edited,
        "unrelated": generate_unrelated,
    }[kind]
    rows = [(1, generate_varied_text(n), "de" if n < 40 else "en") for n in range(400)]
    rows += [(0, generate_noise(1000 + n), "de") for n in range(200)]
    actual = count_values(
        evaluate_quality(documents(spark, *rows)), "doc_id", "base_failed", "kept"
    )
    assert actual == {(1, False, True): 400, (0, False, False): 200}


def test_token_metrics_match_per_word_tokenisation():
    path = resolve_vocabulary_path("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [ENGLISH, RUSSIAN * 3, "a▁b ▁ 𝒳 𝒳 日本語の文章です"]
    metrics = measure_texts([path], pa.array(texts))
    assert metrics["script"].tolist() == ["latin", "cyrillic", "han"]
    for i, text in enumerate(texts):
        tokens = sum(model.encode(split_words(text)), [])
        n = len(tokens)
        collisions = sum(count * (count - 1) for count in Counter(tokens).values())
        assert metrics["chars_per_token"][i] == pytest.approx(
            len("".join(split_words(text))) / n
        )
        assert metrics["fallback_share"][i] == pytest.approx(
            sum(model.is_byte(tokens)) / n
        )
        assert metrics["token_entropy"][i] == pytest.approx(
            math.log2(n * (n - 1) / collisions)
        )
