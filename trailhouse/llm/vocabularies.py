"""Loaders for public tokenizer files, cached per worker. The paths must exist on every executor."""

import base64
import json
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Byte-level BPE pre-tokenization patterns, for raw text and for words joined by single spaces.
_TEXT_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_WORD_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^ \p{L}\p{N}]+"
)
_WORDS_PER_CALL = 128
_WORD_START_MARKER = "▁"


def resolve_vocabulary_path(name: str) -> str:
    """Resolve ``name`` against ``$TOKENIZER_DIR``. Absolute paths are returned unchanged."""
    if not os.path.isabs(name) and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"set {TOKENIZER_DIR_ENV_VAR}, or give an absolute path for {name}"
        )
    return os.path.join(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), name)


@dataclass(frozen=True)
class Vocabulary:
    """A word tokenizer with word-start and byte-fallback flags indexed by token id."""

    encode: Callable[[str], Sequence[int]]
    opens_word: np.ndarray
    is_fallback: np.ndarray

    def spell(self, words: list[str]) -> pa.ListArray:
        """Return each word's token ids. Encoding is batched, which is several times faster."""
        tokens, lengths = [np.empty(0, np.int32)], [[0]]
        for offset in range(0, len(words), _WORDS_PER_CALL):
            batch = words[offset : offset + _WORDS_PER_CALL]
            batch_text = " ".join(batch)
            ids = np.asarray(self.encode(batch_text), np.int32)
            starts = np.flatnonzero(self.opens_word[ids])
            if len(starts) == len(batch) and _WORD_START_MARKER not in batch_text:
                tokens.append(ids)
                lengths.append(np.diff(starts, append=len(ids)))
            else:  # A word contains a character that the tokenizer treats as a space.
                ids_per_word = [
                    np.asarray(self.encode(word), np.int32) for word in batch
                ]
                tokens += ids_per_word
                lengths.append(list(map(len, ids_per_word)))
        return pa.ListArray.from_arrays(
            np.concatenate(lengths).cumsum(), np.concatenate(tokens)
        )


@cache
def load_vocabulary(path: str) -> Vocabulary:
    """Load a SentencePiece ``.model`` or a ``.tiktoken`` file of byte-level BPE ranks."""
    if path.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = list(range(len(model)))
        is_word_start = [
            piece.startswith(_WORD_START_MARKER) for piece in model.id_to_piece(ids)
        ]
        is_fallback = np.logical_or(model.is_byte(ids), model.is_unknown(ids))
        return Vocabulary(model.encode, np.array(is_word_start), is_fallback)
    entries = (line.rpartition(b" ") for line in Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, _, rank in entries}
    encoding = _build_bpe_encoding(ranks, _WORD_PRETOKENIZE_PATTERN)
    tokens = sorted(ranks, key=ranks.get)
    return Vocabulary(
        lambda text: encoding.encode_to_numpy(f" {text}", disallowed_special=()),
        np.array([token.startswith(b" ") for token in tokens]),
        np.array([token.decode(errors="ignore").encode() != token for token in tokens]),
    )


@cache
def load_encoder(path: str) -> Callable[[str], np.ndarray]:
    """Load a ``tokenizers`` JSON file as a text-to-ids encoder that adds no special tokens.

    For plain byte-level BPE, tiktoken computes the same ids from the same file at a sixth of the
    cost. Texts that contain a special token, or that tiktoken rejects, fall back to ``tokenizers``.
    """
    tokenizer = tokenizers.Tokenizer.from_file(path)

    def encode(text: str) -> np.ndarray:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    if not _is_plain_byte_level(tokenizer):
        return encode
    special_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    byte_decoder = _byte_level_alphabet()
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in tokenizer.get_vocab().items()
        if token not in special_tokens
    }
    encoding = _build_bpe_encoding(ranks, _TEXT_PRETOKENIZE_PATTERN)

    def encode_with_tiktoken(text: str) -> np.ndarray:
        if any(token in text for token in special_tokens):
            return encode(text)
        try:
            return encoding.encode_to_numpy(text, disallowed_special=())
        except (
            ValueError
        ):  # The regex engine fails on about 1M consecutive whitespace characters.
            return encode(text)

    return encode_with_tiktoken


def _build_bpe_encoding(ranks: dict[bytes, int], pattern: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def _is_plain_byte_level(tokenizer: tokenizers.Tokenizer) -> bool:
    """Check for standard byte-level BPE with no extra options and merges in token id order."""
    config = json.loads(tokenizer.to_str())
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    options = [config[name] for name in ("normalizer", "truncation", "padding")]
    options += map(
        model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    )
    if (
        model["type"] != "BPE"
        or any(options)
        or not expected.items() <= pre_tokenizer.items()
    ):
        return False
    merged_ids = [model["vocab"][left + right] for left, right in model["merges"]]
    return all(prev_id < next_id for prev_id, next_id in pairwise(merged_ids))


def _byte_level_alphabet() -> dict[int, int]:
    """Map BPE placeholder characters (U+0100 onward) back to the space and non-printable bytes."""
    escaped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return dict(enumerate(escaped_bytes, start=0x100))
