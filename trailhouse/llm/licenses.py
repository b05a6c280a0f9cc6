"""Detect license statements with ordered signature rules, using Spark built-in functions.

A single pass over each text's words acts as a keyword prefilter, so only rules with a matching
keyword are evaluated. Overlaps are resolved by dropping nested matches first, then by priority.
"""

import json
import re
from collections.abc import Mapping, Sequence
from importlib import resources
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    from_json,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from trailhouse.llm.rows import stored

# Every occurrence of these phrases is reported, regardless of the rules.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Java matches a positive character class twice as fast as the equivalent negated class.
_WORD_PATTERN = "[a-zA-Z0-9\x80-\U0010ffff]+"
_PHRASE_PRIORITY = 50
_PATTERN_MACROS = {
    "licence": "licen[cs]e",
    "v": "(?:version |ver |v ?)?",
    "under": "(?:licen[cs]ed|released|distributed|available|published) under"
    "(?: the terms of)?(?: the| an?)?",
    "cc": "(?:cc|creative commons(?: licen[cs]e| lizenz)?)",
    "by": "(?:by|attribution|namensnennung|atribución|reconocimiento)",
    "nc": "(?:nc|non ?commercial|nicht ?kommerziell|no ?comercial|pas d utilisation commerciale)",
    "nd": "(?:nd|no ?deriv(?:s|atives|ative works)|keine bearbeitung(?:en)?|pas de modification)",
    "sa": "(?:sa|share ?alike|compartir ?igual|weitergabe unter gleichen bedingungen)",
    "gpl": "(?:gnu )?general public licen[cs]e",
    "lgpl": "(?:gnu )?(?:lesser|library) general public licen[cs]e",
    "agpl": "(?:gnu )?affero (?:general public licen[cs]e|gpl)",
    "fsf": "(?: as published by the free software foundation(?: either)?)?",
    "later": "(?:of the licen[cs]e )?or (?:at your option )?(?:any )?(?:later|newer|higher)",
}
_SIGNATURES_SCHEMA = (
    "array<struct<label: string, priority: int, keywords: array<string>, pattern: string,"
    " rank: int, is_base: boolean, ahead: int>>"
)


class LicenseRule(NamedTuple):
    """A signature (see ``license_rules.txt``). Unlabelled rules only suppress other matches."""

    label: str | None
    priority: int
    keywords: Sequence[str]
    pattern: str


def parse_rules(text: str) -> list[LicenseRule]:
    """Parse rules in the format of ``license_rules.txt``."""
    rules, priority = [], 0
    for line in map(str.strip, text.splitlines()):
        if line.startswith("priority "):
            priority = int(line.split()[1])
        elif line and not line.startswith("#"):
            label, keywords, pattern = line.split(maxsplit=2)
            pattern = re.sub(
                r"\{([a-z]+)\}", lambda match: _PATTERN_MACROS[match[1]], pattern
            )
            rules.append(
                LicenseRule(
                    label.strip("-") or None, priority, keywords.split(","), pattern
                )
            )
    return rules


def load_default_rules() -> list[LicenseRule]:
    file = resources.files(__package__) / "license_rules.txt"
    return parse_rules(file.read_text(encoding="utf-8"))


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[LicenseRule] | None = None,
    phrases: Mapping[str, str] = BASE_PHRASES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the license ``detections``, in text order, for each row.

    A detection has zero-based ``start`` and ``end`` word offsets, a ``label`` and a ``score``.
    Every occurrence of ``phrases`` is reported with ``is_base`` set, and the other detections are
    unsuppressed matches of ``rules``. If two matches have the same span and priority, the earlier
    rule takes precedence.

    Words are runs of ASCII letters, digits and non-ASCII characters, and matching ignores ASCII
    case. A null text has no words and no detections. Duplicate rows produce duplicate results.
    Texts are read once, and only the match positions are shuffled.
    """
    rules = load_default_rules() if rules is None else rules
    scanned = stored(_scanned(docs, _build_signatures(rules, phrases)), "matches")
    matches = _explode_matches(scanned)
    resolved = _drop_overlapping_matches(matches.filter("NOT is_base")).unionByName(
        matches.filter("is_base")
    )
    score = (col("priority") / 100).alias("score")
    detection = when(
        isnotnull("label"), struct("start", "end", "label", score, "is_base")
    )
    matched_docs = resolved.groupBy("row_no", "doc_id", "n_words").agg(
        sort_array(collect_list(detection)).alias("detections")
    )
    unmatched_docs = scanned.filter(size("matches") == 0).withColumn(
        "detections", array()
    )
    return matched_docs.unionByName(unmatched_docs.drop("matches")).drop("row_no")


def _build_signatures(
    rules: Sequence[LicenseRule], phrases: Mapping[str, str]
) -> list[dict]:
    """Convert rules and phrases to signatures, ranked by precedence.

    Each pattern also consumes the space before every word it matches.
    """
    sorted_rules = sorted(rules, key=lambda rule: -rule.priority)
    signatures = [
        rule._asdict()
        | {"pattern": f"(?i) (?:{rule.pattern})(?= )", "is_base": False, "ahead": 0}
        for rule in sorted_rules
    ]
    for phrase, label in phrases.items():
        first, *rest = words = re.findall(_WORD_PATTERN, phrase)
        # Consume only the first word and use a lookahead, so overlapping occurrences also match.
        pattern = f"(?i) {first}(?={''.join(f' {word}' for word in rest)} )"
        rule = LicenseRule(
            label, _PHRASE_PRIORITY, [max(words, key=len).lower()], pattern
        )
        signatures.append(rule._asdict() | {"is_base": True, "ahead": len(rest)})
    return [signature | {"rank": rank} for rank, signature in enumerate(signatures)]


def _scanned(docs: DataFrame, signatures: list[dict]) -> DataFrame:
    """Return each row's matching signatures, with the word counts of their gaps and matches."""
    keywords = sorted(
        {keyword for signature in signatures for keyword in signature["keywords"]}
    )
    all_keywords = from_json(lit(json.dumps(keywords)), "array<string>")
    all_signatures = from_json(lit(json.dumps(signatures)), _SIGNATURES_SCHEMA)

    def count_spaces(text: Column) -> Column:
        return octet_length(text) - octet_length(replace(text, lit(" ")))

    def apply_signature(signature: Column) -> Column:
        segments = split(
            regexp_replace("spaced", signature.pattern, lit("\n$0\n")), "\n"
        )
        with_counts = signature.withField(
            "stretches", transform(segments, count_spaces)
        )
        return with_counts.dropFields("keywords", "pattern")

    text = coalesce("text", lit(""))
    words = regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0)
    normalized = concat_ws(
        " ", lit(""), regexp_extract_all("text", lit(_WORD_PATTERN), 0), lit("")
    )
    candidates = F.filter(
        all_signatures, lambda sig: arrays_overlap(sig.keywords, "keywords")
    )
    matches = F.filter(
        transform(candidates, apply_signature), lambda sig: size(sig.stretches) > 1
    )
    return (
        docs.select("doc_id", text.alias("text"))
        .withColumn("words", words)
        .withColumn("n_words", size("words").cast("long"))
        .withColumn("keywords", array_intersect("words", all_keywords))
        .withColumn("spaced", when(size("keywords") > 0, normalized))
        .withColumn("matches", when(isnotnull("spaced"), matches).otherwise(array()))
        .select("doc_id", "n_words", "matches")
    )


def _explode_matches(scanned: DataFrame) -> DataFrame:
    """Return one row per match. Gaps and matches alternate, so a running sum gives the offsets."""
    cum_words = F.sum("words").over(
        Window.partitionBy("row_no", "rank").orderBy("stretch")
    )
    return (
        scanned.filter(size("matches") > 0)
        .repartition("row_no")
        .select("row_no", "doc_id", "n_words", inline("matches"))
        .select("*", posexplode("stretches").alias("stretch", "words"))
        .drop("stretches")
        .withColumns(
            {"start": cum_words - col("words"), "end": cum_words + col("ahead")}
        )
        .filter("stretch % 2 = 1")
        .drop("stretch", "words", "ahead")
    )


def _drop_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Drop matches nested inside another match, then those that overlap a higher-ranked one."""
    position_window = Window.partitionBy("row_no").orderBy("start", desc("end"), "rank")
    prev_max_end = F.max("end").over(
        position_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    best_rank = F.min("rank").over(Window.partitionBy("row_no", "word"))
    return (
        matches.withColumn("reached", prev_max_end)
        .filter(isnull("reached") | (col("reached") < col("end")))
        .withColumn("word", explode(sequence("start", col("end") - 1)))
        .withColumn("best_rank", best_rank)
        .groupBy(*matches.columns)
        .agg(F.min("best_rank").alias("best_rank"))
        .filter("best_rank = rank")
        .drop("best_rank")
    )
