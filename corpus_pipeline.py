"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage consumes the full output of the previous stage, and all but the last preserve the input
columns. See ``trailhouse.llm`` for the handling of null ids, languages and sources, duplicate rows,
extra columns and empty tables.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from trailhouse import build_session, configure
from trailhouse.llm import exact_dedup, fertility, packing, runs, simhash
from trailhouse.llm.stages import run_stages
from trailhouse.workspace import generate_workspace_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out null, short and repetitive texts, and per-language tokenisation outliers."""
    configure(spark)
    return fertility.drop_low_quality(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest text, then the lowest id."""
    configure(spark)
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each connected component of SimHash near-duplicates."""
    configure(spark)
    return simhash.drop_near_duplicates(docs, runs.SHINGLE_WORDS, runs.MAX_BIT_DISTANCE)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target word share, with one row per sampled document per epoch.

    In a source's final, partial epoch, a text may be trimmed to the sampled passages. ``n_chars``
    is recomputed. Texts without words are dropped.
    """
    configure(spark)
    mixed_df = runs.build_default_mix(docs).documents()
    if "n_chars" in docs.columns:
        mixed_df = mixed_df.withColumn(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return mixed_df


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every chunk of every row, including upsampled rows, into 1,024-token sequences.

    Each chunk includes its token ``ids``, so ``packing.build_token_sequences`` needs no other input.
    """
    configure(spark)
    return packing.pack_documents(docs, with_ids=True)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mix", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def materialize_stages(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> dict[str, str]:
    """Run stages not yet materialized in ``output_dir`` for this input; return each stage's path."""
    stages = [(name, partial(stage, spark, sf_dir=sf_dir)) for name, stage in STAGES]
    return run_stages(runs.read_table(spark, sf_dir, "documents"), stages, output_dir)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents`` in ``sf_dir``, writing stage outputs to the workspace."""
    *_, final_path = materialize_stages(
        spark, sf_dir, generate_workspace_path(spark, "corpus")
    ).values()
    return spark.read.parquet(final_path)


def main(argv: Sequence[str] | None = None) -> None:
    """Prepare a corpus, and list each stage's rows and folder. Run it again after a stop."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output", help="a folder, shared by all executors, for the stages' results"
    )
    args = parser.parse_args(argv)
    spark = build_session("corpus-pipeline")
    for name, path in materialize_stages(spark, args.data, args.output).items():
        print(name, spark.read.parquet(path).count(), path, sep="\t")


if __name__ == "__main__":
    main()
