"""Entry points that run each operator on a full input table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    length,
    lit,
)

from trailhouse.llm import (
    exact_dedup,
    fertility,
    language,
    licenses,
    main_text,
    mixing,
    packing,
    sharding,
    simhash,
    warc,
)
from trailhouse.session import configure
from trailhouse.sources.inputs import input_path
from trailhouse.workspace import generate_workspace_path

SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
WEIGHT_CYCLE = [1.0, 2.0, 3.0]
N_SHARDS = 24
N_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents`` or ``pages`` table, inferring its schema."""
    return configure(spark).read.parquet(input_path(data_dir, table_name))


def build_default_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix matching the corpus word count, with cyclic weights 1, 2, 3 and up to 3 epochs."""
    return mixing.mix_sources(docs, mixing.assign_cyclic_weights(docs, WEIGHT_CYCLE))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back and return each record's metadata."""
    archive = warc.WarcArchive(spark, generate_workspace_path(spark, "archive"))
    archive.write(read_table(spark, data_dir, "pages"))
    return archive.records().select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return simhash.find_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE).drop(
        "row_key"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train language filters on four of five folds and predict every document's language."""
    docs = read_table(spark, data_dir, "documents")
    fold = crc32(col("doc_id").cast("string")) % N_FOLDS
    filters = language.train_language_filters(docs.filter(fold != 0))
    return language.identify_languages(docs, filters).select(
        "doc_id", fold.eqNullSafe(0).alias("held_out"), "lang_pred", "score"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return exact_dedup.find_exact_duplicates(docs).drop("row_key")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default mix samples from each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return build_default_mix(docs).words_taken()


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    texts = main_text.extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the highest confidence score."""

    def join_labels(detections: Column) -> Column:
        return array_join(array_sort(array_distinct(detections.label)), ",")

    all_detections = col("detections")
    base_detections = F.filter(all_detections, lambda detection: detection.is_base)
    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_detections).cast("long").alias("n_base"),
        array_min(base_detections.start).alias("first_word"),
        array_max(base_detections.start).alias("last_word"),
        join_labels(base_detections).alias("base_labels"),
        join_labels(all_detections).alias("labels"),
        coalesce(array_max(all_detections.score), lit(0.0)).alias("score"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition and fertility metrics and its quality filter result."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return fertility.evaluate_quality(docs).select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "reason",
        "script",
        *fertility.TOKEN_METRICS
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into shards and return each stored row's position, size and checksum."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    shard_dir = generate_workspace_path(spark, "shards")
    sharding.write_shards(docs, shard_dir, N_SHARDS)
    shards = sharding.read_shards(spark, shard_dir, docs.schema)
    content = coalesce("row.text", lit("")).cast("binary")
    size = (length(content).cast("long") + 8).alias("size")
    checksum = crc32(content).alias("text_crc32")
    # Shards are balanced by row count, so adding one would redistribute rows across all shards.
    strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return shards.select(
        "row.doc_id", size, checksum, strategy, "shard", "slot", grown_shard
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack tokenized documents into 1,024-token sequences and return each chunk's position."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"))
