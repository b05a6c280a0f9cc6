"""Word, repetition and token metrics for a batch of texts.

Words are dictionary-encoded first, so each distinct word is measured and tokenized once per batch.
"""

import sys
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash

from trailhouse.llm.text import to_code_points
from trailhouse.llm.vocabularies import Vocabulary, load_vocabulary

METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " script string, chars_per_token double, fallback_share double, token_entropy double,"
    " family_keys array<long>"
)
N_LSH_KEYS = 5

_SYMBOL_PATTERN = "[#*$%&|<>]"
# Order matters: a letter is assigned to the last script whose pattern matches it.
_SCRIPT_PATTERNS = {
    "other": r"\p{L}",
    "latin": r"\p{Latin}",
    "cyrillic": r"\p{Cyrillic}",
    "greek": r"\p{Greek}",
    "arabic": r"\p{Arabic}",
    "hebrew": r"\p{Hebrew}",
    "devanagari": r"\p{Devanagari}",
    "thai": r"\p{Thai}",
    "hangul": r"\p{Hangul}",
    "han": r"[\p{Han}\p{Hiragana}\p{Katakana}]",
}


def measure_texts(
    vocab_paths: Sequence[str], texts: pa.Array
) -> dict[str, np.ndarray | list]:
    """Compute the ``METRICS_SCHEMA`` columns, averaging token metrics across vocabularies."""
    words = _TextSegments(pc.ascii_split_whitespace(texts))
    word_chars = words.total(pc.utf8_length(words.distinct))
    token_metrics = [
        _compute_token_metrics(words, word_chars, load_vocabulary(p))
        for p in vocab_paths
    ]
    chars_per_token, fallback_share, token_entropy = np.mean(token_metrics, axis=0)
    return {
        "n_words": words.count(),
        "word_chars": word_chars,
        "n_symbols": words.total(
            pc.count_substring_regex(words.distinct, _SYMBOL_PATTERN)
        ),
        "n_dup_lines": _count_duplicate_lines(
            _TextSegments(pc.split_pattern(texts, "\n"))
        ),
        "n_repeat_words": _count_repeated_trigram_words(words),
        "script": _detect_dominant_scripts(texts),
        "chars_per_token": chars_per_token,
        "fallback_share": fallback_share,
        "token_entropy": token_entropy,
        "family_keys": list(_compute_lsh_keys(texts, words)),
    }


class _TextSegments:
    """Dictionary-encoded non-blank words or lines from a batch of texts.

    For each segment, ``owners`` holds its text index and ``ids`` its index into ``distinct``.
    """

    def __init__(self, split_texts: pa.ListArray) -> None:
        segments = split_texts.flatten()
        non_blank = pc.and_not(pc.not_equal(segments, ""), pc.ascii_is_space(segments))
        encoded = segments.filter(non_blank).dictionary_encode()
        self.n_texts = len(split_texts)
        self.owners = pc.list_parent_indices(split_texts).filter(non_blank).to_numpy()
        self.ids = encoded.indices.to_numpy().astype(np.int64)
        self.distinct = encoded.dictionary

    def count(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        return np.bincount(self.owners[selection], minlength=self.n_texts)

    def total(self, values_by_id: pa.Array) -> np.ndarray:
        values = values_by_id.to_numpy()[self.ids]
        return np.bincount(self.owners, values, self.n_texts).astype(np.int64)

    def recurrences(
        self, positions: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``positions`` whose key recurs in the same text, and each next occurrence."""
        order = np.argsort(keys, kind="stable")
        positions, keys = positions[order], keys[order]
        text_indices = self.owners[positions]
        is_repeat = (keys[1:] == keys[:-1]) & (text_indices[1:] == text_indices[:-1])
        return positions[:-1][is_repeat], positions[1:][is_repeat]


def _count_duplicate_lines(lines: _TextSegments) -> np.ndarray:
    _, duplicate_positions = lines.recurrences(np.arange(len(lines.ids)), lines.ids)
    return lines.count(duplicate_positions)


def _count_repeated_trigram_words(words: _TextSegments) -> np.ndarray:
    starts = np.flatnonzero(words.owners[:-2] == words.owners[2:])
    bigrams = words.ids[starts] * len(words.distinct) + words.ids[starts + 1]
    bigram_ids = (
        pa.array(bigrams).dictionary_encode().indices.to_numpy().astype(np.int64)
    )
    trigrams = bigram_ids * len(words.distinct) + words.ids[starts + 2]
    repeat_starts = np.concatenate(words.recurrences(starts, trigrams))
    repeat_mask = np.zeros(len(words.ids), bool)
    repeat_mask[repeat_starts[:, None] + np.arange(3)] = True
    return words.count(repeat_mask)


def _compute_lsh_keys(texts: pa.Array, words: _TextSegments) -> np.ndarray:
    """Compute LSH keys per text. Duplicates share at least one, and unrelated texts rarely do.

    The first key hashes the text without whitespace. Each remaining key combines two MinHashes of
    its word trigrams, since a single MinHash would also match texts that only share a phrase.
    """
    keys = np.empty((words.n_texts, N_LSH_KEYS), np.uint64)
    normalized = (text.translate(None, b" \t\n\v\f\r") for text in _as_bytes(texts))
    keys[:] = np.fromiter(map(xxhash.xxh64_intdigest, normalized), np.uint64)[:, None]
    lowercase_words = _as_bytes(pc.utf8_lower(words.distinct))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, lowercase_words), np.uint64)[
        words.ids
    ]
    starts = np.flatnonzero(words.owners[:-2] == words.owners[2:])
    trigram_hashes = (
        _mix_hashes(_mix_hashes(hashes[starts]) + hashes[starts + 1])
        + hashes[starts + 2]
    )
    text_indices, offsets = np.unique(words.owners[starts], return_index=True)
    for band in range(1, N_LSH_KEYS):
        rehashed = _mix_hashes(trigram_hashes)
        trigram_hashes = _mix_hashes(rehashed)
        minhashes = np.minimum.reduceat(rehashed, offsets)
        keys[text_indices, band] = _mix_hashes(minhashes) + np.minimum.reduceat(
            trigram_hashes, offsets
        )
    return keys.view(np.int64)


def _as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ (hashes >> 32)) * 0x9E3779B97F4A7C15


def _compute_token_metrics(
    words: _TextSegments, word_chars: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Compute characters per token, fallback token share and token collision entropy per text.

    Collision entropy is -log2 of the probability that two of a text's tokens are equal. Unlike
    Shannon entropy, its estimate does not grow with text length, so the same thresholds work for
    short and long texts.
    """
    word_tokens = vocabulary.spell(words.distinct.to_pylist())
    n_tokens = words.total(word_tokens.value_lengths())
    vocab_size = len(vocabulary.is_fallback)
    tokens = word_tokens.take(words.ids).flatten().to_numpy()
    text_token_keys = (
        np.repeat(np.arange(words.n_texts) * vocab_size, n_tokens) + tokens
    )
    text_token_keys, counts = np.unique(text_token_keys, return_counts=True)
    text_indices, ids = np.divmod(text_token_keys, vocab_size)
    n_fallbacks = np.bincount(
        text_indices, counts * vocabulary.is_fallback[ids], words.n_texts
    )
    n_collisions = np.bincount(text_indices, counts * (counts - 1), words.n_texts)
    entropy = np.log2(
        np.maximum(n_tokens * (n_tokens - 1), 1) / np.maximum(n_collisions, 1)
    )
    return np.vstack(
        [np.array([word_chars, n_fallbacks]) / np.maximum(n_tokens, 1), entropy]
    )


def _detect_dominant_scripts(texts: pa.Array) -> np.ndarray:
    """Return each text's most frequent script, or ``none`` if it has no letters."""
    names = np.array(["none", *_SCRIPT_PATTERNS], object)
    code_points, text_indices = to_code_points(texts)
    bins = text_indices * len(names) + _script_lookup_table()[code_points]
    counts = np.bincount(bins, minlength=len(texts) * len(names)).reshape(
        -1, len(names)
    )
    counts[:, 0] = 0
    return names[counts.argmax(axis=1)]


@cache
def _script_lookup_table() -> np.ndarray:
    script_ids = np.zeros(sys.maxunicode + 1, np.uint8)
    characters = "".join(
        map(chr, range(0x40000))
    )  # Higher Unicode planes contain no letters.
    for script_id, pattern in enumerate(_SCRIPT_PATTERNS.values(), start=1):
        for match in regex.finditer(f"{pattern}+", characters):
            script_ids[match.start() : match.end()] = script_id
    return script_ids
