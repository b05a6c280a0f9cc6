"""Tests for the corpus pipeline stages and for invariants shared by all runs."""

import re
from collections import Counter
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import expr

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    pages,
    get_physical_plan,
    generate_text,
    row_multiset,
    split_words,
)
from tests.samples import count_values, records
from trailhouse.llm import runs
from trailhouse.llm.packing import PackingConfig, build_token_sequences
from trailhouse.llm.simhash import find_near_duplicates
from trailhouse.llm.vocabularies import load_encoder, resolve_vocabulary_path
from trailhouse.workspace import materialized

NATIVE_RUNS = [runs.exact_duplicates, runs.source_mix, runs.license_scan]
OTHER_RUNS = [
    runs.warc_round_trip,
    runs.simhash_near_dedup,
    runs.language_id,
    runs.html_extraction,
    runs.quality_rules,
    runs.shuffled_shards,
    runs.best_fit_packing,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def no_corpus(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no_corpus")
    documents(spark).write.parquet(f"{data_dir}/documents.parquet")
    pages(spark).write.parquet(f"{data_dir}/pages.parquet")
    return str(data_dir)


def test_each_stage_consumes_previous_stage_output(spark, typical, tmp_path):
    docs = runs.read_table(spark, typical, "documents")
    data_dir = str(tmp_path)
    # Add synthetic near-duplicates whose fingerprints fall within the SimHash distance threshold.
    edits = {"doc_id": expr("-1 - doc_id"), "text": expr("text || ' edited'")}
    near_duplicates = docs.where("n_chars > 9000").withColumns(edits)
    docs.union(near_duplicates).write.parquet(f"{data_dir}/documents.parquet")
    tables = [runs.read_table(spark, data_dir, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        tables.append(materialized(stage(spark, tables[-1], data_dir), name))
    raw, filtered, exact_deduped, near_deduped, mixed, packed = tables
    assert all(table.dtypes == raw.dtypes for table in tables[:-1])
    assert (
        row_multiset(raw)
        > row_multiset(filtered)
        > row_multiset(exact_deduped)
        > row_multiset(near_deduped)
    )
    assert count_values(filtered, "doc_id") == count_values(
        runs.quality_rules(spark, data_dir).where("kept"), "doc_id"
    )
    dedup_key = r"regexp_replace(text, '\\s', '')"
    assert count_values(exact_deduped, dedup_key) == Counter(
        set(count_values(filtered, dedup_key))
    )
    assert count_values(near_deduped, "doc_id") == Counter(
        set(count_values(find_near_duplicates(exact_deduped), "component_id"))
    )

    word_counts = Counter()
    for row in records(mixed):
        word_counts[row["doc_id"]] += len(split_words(row["text"]))
    sampled_counts = (
        runs.build_default_mix(near_deduped).words_taken().select("doc_id", "taken")
    )
    assert word_counts == Counter(dict(sampled_counts.collect()))
    assert mixed.where("n_chars != length(text)").isEmpty()
    assert count_values(packed.where("piece = 0"), "doc_id") == count_values(
        mixed, "doc_id"
    )
    assert row_multiset(corpus_pipeline.run(spark, data_dir)) == row_multiset(packed)


def test_token_sequences_can_be_built_from_final_stage_output(spark):
    texts = [generate_text(1), generate_text(1), generate_text(1, 30)]
    pieces = corpus_pipeline.pack_sequences(
        spark, documents(spark, *((1, text) for text in texts)), ""
    )
    actual = []
    for sequence in build_token_sequences(pieces).collect():
        ids = iter(sequence.ids)
        actual += [[next(ids) for _ in range(length)] for length in sequence.lengths]
    encode = load_encoder(resolve_vocabulary_path(PackingConfig.tokenizer))
    assert sorted(actual) == sorted(
        [*encode(text).tolist(), PackingConfig.end_id] for text in texts
    )


def test_cli_lists_stage_outputs_and_reuses_them_on_rerun(spark, tmp_path, capsys):
    docs = documents(
        spark,
        (1, generate_text(1)),
        (2, generate_text(1)),
        (3, generate_text(1).title()),
        (4, "short"),
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for _ in range(2):
        corpus_pipeline.main([str(tmp_path), f"{tmp_path}/prepared"])
    summaries = [line.split("\t") for line in capsys.readouterr().out.splitlines()]
    assert summaries[:5] == summaries[5:]
    assert [name for name, _, _ in summaries[:5]] == list(dict(corpus_pipeline.STAGES))
    assert [int(n_rows) for _, n_rows, _ in summaries[:5]] == [3, 2, 1, 1, 1]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_rows_and_conflicting_columns(spark, name):
    docs = make_edge_case_documents(spark)
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    assert (
        set() < set(count_values(result, "doc_id")) <= set(count_values(docs, "doc_id"))
    )
    assert result.dtypes == docs.dtypes or name == "best_fit_packing"


@pytest.mark.parametrize("run", NATIVE_RUNS + OTHER_RUNS)
def test_empty_input_returns_empty_result(spark, no_corpus, run):
    assert run(spark, no_corpus).collect() == []


@pytest.mark.parametrize("run", NATIVE_RUNS)
def test_native_run_executes_entirely_in_jvm(spark, typical, run):
    write = DataFrameWriter.parquet
    with mock.patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=write
    ) as write_spy:
        steps = [
            run(spark, typical),
            *(call.args[0]._df for call in write_spy.call_args_list),
        ]
    assert len(steps) > 1
    assert not any(
        re.search("EvalPython|InArrow|InPandas|RDD", get_physical_plan(step))
        for step in steps
    )
