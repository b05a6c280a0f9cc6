"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share hash functions
and are interleaved by bit position, so one probe returns a bitmask of languages. ANDing an
n-gram's probes gives every language whose filter contains it.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_or,
    col,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    make_valid_utf8,
    pmod,
    shiftright,
    xxhash64,
)

from trailhouse.llm.text import to_code_points, map_text_column
from trailhouse.tasks import Batches, map_batches
from trailhouse.workspace import materialized

UNDETERMINED = "und"
# Caps the size of the broadcast model, which takes 1 MB per eight languages.
MAX_LANGUAGES = 512

_NGRAM_LENGTHS = (1, 3, 4, 5)
_POSITION_BITS, _PROBES = 20, 3
_BLOOM_FILTER_BITS = 1 << _POSITION_BITS
_CHARS_PER_BATCH = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SPACE = ord(" ")
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language.

    Bit ``b`` of ``masks[s, position]`` belongs to ``languages[8 * s + b]``. Languages are ordered
    by descending frequency, so ties go to the most frequent one.
    """

    languages: list[str]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def coverage(self, texts: pa.Array) -> np.ndarray:
        """Estimate the fraction of each text's n-grams that belong to each language."""
        hits = np.zeros((len(texts), len(self.masks), 8))
        ngram_counts = np.zeros(len(texts))
        for text_ids, hashes in _iter_ngram_hashes(texts):
            text_slice = slice(text_ids[0], text_ids[-1] + 1)
            offsets = (text_ids - text_ids[0]).astype(np.int64) << 8
            probes = [
                hashes >> (_POSITION_BITS * i) & _BLOOM_FILTER_BITS - 1
                for i in range(_PROBES)
            ]
            for mask_idx, masks in enumerate(self.masks):
                matches = np.bitwise_and.reduce([masks[probe] for probe in probes])
                # Count mask values first, so one matrix product gives the hits for 8 languages.
                counts = np.bincount(
                    offsets + matches, minlength=offsets[-1] + 256
                ).reshape(-1, 256)
                hits[text_slice, mask_idx] += counts @ _BYTE_TO_BITS
            ngram_counts[text_slice] += counts.sum(axis=1)
        hits = hits.reshape(len(texts), -1)[:, : len(self.languages)]
        # Correct for Bloom filter false positives among the n-grams that a language lacks.
        excess = hits / np.maximum(ngram_counts, 1)[:, None] - self.false_positive_rates
        return np.clip(excess / np.maximum(1 - self.false_positive_rates, 1e-9), 0, 1)

    def predict(self, texts: pa.Array) -> dict[str, np.ndarray]:
        scores = np.zeros((len(texts), 1 + len(self.languages)))
        if self.languages:
            scores[:, 1:] = self.coverage(texts)
        has_letter = np.array(
            [any(map(str.isalpha, text)) for text in texts.to_pylist()], bool
        )
        scores[~has_letter] = 0
        scores[has_letter, 0] = -1
        labels = np.array([UNDETERMINED, *self.languages], object)
        return {
            "lang_pred": labels[scores.argmax(axis=1)],
            "score": scores.max(axis=1).clip(0),
        }


def train_language_filters(
    labelled_docs: DataFrame,
    texts_per_language: int = 10_000,
    min_frequency: float = 1e-6,
    max_frequency_ratio: float = 4.0,
) -> LanguageFilters:
    """Train the Bloom filters on the ``text`` of rows with a non-null ``lang``.

    Languages with more than ``texts_per_language`` rows are downsampled by text hash to roughly
    that size. Duplicate texts count once. An n-gram is added to a language's filter if its relative
    frequency is at least ``min_frequency`` and it is at most ``max_frequency_ratio`` times as
    frequent in any other language. This excludes n-grams from quotations and mislabelled texts.
    """
    df = labelled_docs.select("lang", "text").filter(isnotnull("lang"))
    ranked_languages = df.groupBy("lang").count().orderBy(desc("count"), "lang")
    doc_counts = dict(ranked_languages.head(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    bloom_words = np.zeros((len(doc_counts), _BLOOM_FILTER_BITS // 64), "<i8")
    if doc_counts:
        language_idx = (array_position(lit(list(doc_counts)), col("lang")) - 1).cast(
            "int"
        )
        hash_bucket = pmod(
            xxhash64("text"), lit(list(doc_counts.values()))[col("language")]
        )
        sample = df.select(language_idx.alias("language"), "text").dropna()
        sample = sample.filter(hash_bucket < texts_per_language).distinct()
        nonzero_words = _build_bloom_words(
            sample, len(doc_counts), min_frequency, max_frequency_ratio
        ).toArrow()
        languages, word_indices, bits = (
            column.to_numpy() for column in nonzero_words.columns
        )
        bloom_words[languages, word_indices] = bits
    masks = np.zeros((-(-len(doc_counts) // 8), _BLOOM_FILTER_BITS), np.uint8)
    for language, words in enumerate(bloom_words):
        masks[language // 8] |= (
            np.unpackbits(words.view(np.uint8), bitorder="little") << language % 8
        )
    fill_ratios = (
        np.bitwise_count(bloom_words.view(np.uint64)).sum(axis=1) / _BLOOM_FILTER_BITS
    )
    return LanguageFilters(list(doc_counts), masks, fill_ratios**_PROBES)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Predict each document's language from its text alone, without a shuffle.

    Returns ``doc_id``, ``lang_pred`` and ``score`` for each input row. The score is the fraction of
    the text's n-grams that belong to the predicted language.

    Null texts and texts without letters get ``und`` with a score of 0, as do all texts if the model
    has no languages. Any other text gets a trained language, with ties going to the most frequent.
    """
    broadcast_filters = docs.sparkSession.sparkContext.broadcast(filters)
    return map_text_column(
        docs.select("doc_id", "text"),
        "text",
        lambda texts: broadcast_filters.value.predict(texts),
        "lang_pred string, score double",
    )


def _build_bloom_words(
    sample: DataFrame,
    n_languages: int,
    min_frequency: float,
    max_frequency_ratio: float,
) -> DataFrame:
    """Return the non-zero 64-bit words of each language's Bloom filter."""
    texts = sample.withColumn("text", make_valid_utf8("text"))
    counts = map_batches(texts, _count_ngrams, "language int, gram long, n long")
    counts = materialized(
        counts.groupBy("language", "gram").agg(F.sum("n").alias("n")), "grams"
    )
    totals = dict(counts.groupBy("language").sum("n").collect())
    total = lit([totals.get(language, 1) for language in range(n_languages)])[
        col("language")
    ]
    threshold = F.max("share").over(Window.partitionBy("gram")) / max_frequency_ratio
    return (
        counts.withColumn("share", col("n") / total)
        .filter(col("share") >= min_frequency)
        .withColumn("needed", threshold)
        .filter("share >= needed")
        .select("language", explode(_bloom_positions(col("gram"))).alias("position"))
        .groupBy("language", shiftright("position", 6))
        .agg(bit_or(expr("shiftleft(1L, CAST(position % 64 AS int))")))
    )


def _bloom_positions(ngram_hash: Column) -> Column:
    fields = (shiftright(ngram_hash, _POSITION_BITS * i) for i in range(_PROBES))
    return array(*(field.bitwiseAND(_BLOOM_FILTER_BITS - 1) for field in fields))


def _count_ngrams(batches: Batches) -> Batches:
    for batch in batches:
        for language in batch["language"].unique():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            if hash_chunks := [hashes for _, hashes in _iter_ngram_hashes(texts)]:
                hashes, counts = pc.value_counts(
                    pa.chunked_array(hash_chunks)
                ).flatten()
                columns = [pa.repeat(language, len(hashes)), hashes, counts]
                yield pa.record_batch(columns, names=["language", "gram", "n"])


def _iter_ngram_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of ``(text indices, hashes)`` covering all n-grams in ``texts``.

    Letters are lowercased, and each run of other characters is collapsed to a single space.
    """
    code_points, text_ids = to_code_points(texts)
    chars = _case_folding_table()[code_points]
    keep_mask = chars != _SPACE
    keep_mask[1:] |= keep_mask[:-1] | (text_ids[1:] != text_ids[:-1])
    keep_mask[:1] = True
    chars = chars[keep_mask]
    text_ids = text_ids[keep_mask]
    for start in range(0, len(chars), _CHARS_PER_BATCH):
        hashes = np.zeros(_CHARS_PER_BATCH, np.uint64)
        for length in range(1, max(_NGRAM_LENGTHS) + 1):
            ngram_ends = slice(
                start + length - 1, start + length - 1 + _CHARS_PER_BATCH
            )
            hashes = (
                hashes[: len(chars[ngram_ends])] + chars[ngram_ends]
            ) * _HASH_MULTIPLIER
            hashes ^= hashes >> 32
            if length in _NGRAM_LENGTHS:
                is_valid = text_ids[start : start + len(hashes)] == text_ids[ngram_ends]
                if length == 1:
                    is_valid = chars[ngram_ends] != _SPACE
                if is_valid.any():
                    yield text_ids[ngram_ends][is_valid], hashes[is_valid].view(
                        np.int64
                    )


@cache
def _case_folding_table() -> np.ndarray:
    """Build a code point lookup table mapping letters and marks to lowercase, others to a space."""
    table = np.full(sys.maxunicode + 1, _SPACE, np.uint32)
    for character in map(
        chr, range(0x40000)
    ):  # Higher Unicode planes contain no letters.
        if unicodedata.category(character)[0] in "LM":
            table[ord(character)] = ord(character.lower()[0])
    return table
