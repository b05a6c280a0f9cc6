"""Read and write raw files by exact object key, as given in file notifications.

Spark's readers treat paths as globs and skip hidden files, and its writers generate file names.
Each task therefore opens its files directly, and the file list is never collected to the driver.
"""

import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    decode,
    explode,
    floor,
    lit,
    raise_error,
    sequence,
    when,
)

from trailhouse.session import parallelism
from trailhouse.sources import files
from trailhouse.tasks import (
    BATCH_BYTES,
    Batches,
    map_batches,
    resolve_arrow_file_system,
)

_SIZES_SCHEMA = "object_key string, n_bytes long"
_LINES_SCHEMA = "object_key string, line binary"
_PARTS_SCHEMA = "object_key string, range_no long, part_no long, content binary"


@dataclass(frozen=True)
class ObjectStore:
    """An object store under ``root``. Uncompressed files are read in splits of ``split_bytes``.

    On write, files are sorted and compressed in parallel, in ranges of ``split_lines`` lines.
    """

    spark: SparkSession
    root: str
    split_bytes: int = 128 << 20
    split_lines: int = 4096

    def put(self, lines: DataFrame) -> None:
        """Write ``object_key, line_no, line`` rows as one file per key, gzipped for ``.gz`` keys."""
        key = col("object_key")
        invalid_key_error = raise_error(concat(lit("not the key of a file: "), key))
        validated_key = (
            when(_is_invalid_key(), invalid_key_error)
            .otherwise(key)
            .alias("object_key")
        )
        range_no = floor(col("line_no") / self.split_lines)
        line_ranges = (
            lines.withColumn("range_no", range_no)
            .repartition(parallelism(self.spark), key, "range_no")
            .sortWithinPartitions(key, "line_no")
            .select(
                validated_key,
                "range_no",
                concat("line", lit("\n")).cast("binary").alias("line"),
            )
        )
        sorted_parts = (
            map_batches(line_ranges, _encode_parts, _PARTS_SCHEMA)
            .repartition(parallelism(self.spark), key)
            .sortWithinPartitions(key, "range_no", "part_no")
            .select(key, "content")
        )
        written_keys = map_batches(
            sorted_parts, partial(_write, self._location), "object_key string"
        )
        written_keys.write.format("noop").mode("append").save()

    def sizes(self, keys: DataFrame) -> DataFrame:
        """Return each ``object_key`` with its size, ``n_bytes``, or null if it is not a file."""
        repartitioned_keys = keys.repartition(parallelism(self.spark), "object_key")
        flagged_keys = repartitioned_keys.select(
            "object_key", _is_invalid_key().alias("is_no_name")
        )
        return map_batches(
            flagged_keys, partial(_get_object_sizes, self._location), _SIZES_SCHEMA
        )

    def lines(self, object_sizes: DataFrame) -> DataFrame:
        """Read the files found by ``sizes`` into one ``object_key, line`` row per line."""
        gzip_split_size = when(col("object_key").endswith(".gz"), col("n_bytes"))
        splits = (
            object_sizes.filter("n_bytes > 0")
            .withColumn("step", gzip_split_size.otherwise(self.split_bytes))
            .withColumn("start", explode(sequence(lit(0), col("n_bytes") - 1, "step")))
            .repartition(parallelism(self.spark), "object_key", "start")
            .selectExpr("object_key", "start", "start + step AS end")
        )
        binary_lines = map_batches(
            splits, partial(_read_splits, self._location), _LINES_SCHEMA
        )
        return binary_lines.withColumn("line", col("line").cast("string"))

    @property
    def _location(self) -> str:
        return files.qualify_path(self.spark, self.root)


def _is_invalid_key() -> Column:
    """Flag keys with path traversal, a non-canonical path, a NUL or a segment over 255 bytes."""
    key_bytes = decode(col("object_key").cast("binary"), "ISO-8859-1")
    return key_bytes.rlike(r"(^|/)\.{0,2}(/|\z)|\x00|[^/]{256}")


def _iter_rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _encode_parts(batches: Batches) -> Batches:
    """Encode each line range as size-bounded parts that can be concatenated even when gzipped."""
    for (key, range_no), rows in groupby(_iter_rows(batches), itemgetter(0, 1)):
        for part_no, (*_, first_line) in enumerate(rows):
            content = bytearray(first_line)
            while len(content) < BATCH_BYTES and (row := next(rows, None)):
                content += row[-1]
            encoded = (
                pa.Codec("gzip").compress(content) if key.endswith(".gz") else content
            )
            part = {"object_key": key, "range_no": range_no, "part_no": part_no}
            yield pa.RecordBatch.from_pylist([part | {"content": bytes(encoded)}])


def _write(root: str, batches: Batches) -> Batches:
    file_system, base_path = resolve_arrow_file_system(root)
    for key, rows in groupby(_iter_rows(batches), itemgetter(0)):
        parent_dir = f"{base_path}/{key}".rpartition("/")[0]
        temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
        file_system.create_dir(parent_dir)
        with file_system.open_output_stream(temp_path, None, 1 << 16) as stream:
            stream.writelines(content for _, content in rows)
        file_system.move(temp_path, f"{base_path}/{key}")
        yield pa.record_batch({"object_key": [key]})


def _get_object_sizes(root: str, batches: Batches) -> Batches:
    file_system, base_path = resolve_arrow_file_system(root)
    for batch in batches:
        valid_keys = [key for key, is_invalid in _iter_rows([batch]) if not is_invalid]
        file_infos = file_system.get_file_info(
            [f"{base_path}/{key}" for key in valid_keys]
        )
        sizes = {
            key: info.size for key, info in zip(valid_keys, file_infos) if info.is_file
        }
        n_bytes = pa.array(map(sizes.get, batch["object_key"].to_pylist()), pa.int64())
        yield pa.record_batch({"object_key": batch["object_key"], "n_bytes": n_bytes})


def _read_splits(root: str, batches: Batches) -> Batches:
    file_system, base_path = resolve_arrow_file_system(root)
    for key, start, end in _iter_rows(batches):
        for chunk in _read_line_chunks(file_system, f"{base_path}/{key}", start, end):
            lines = pa.array(chunk.splitlines(), pa.binary())
            yield pa.record_batch(
                {"object_key": pa.repeat(key, len(lines)), "line": lines}
            )


def _read_line_chunks(
    file_system: fs.FileSystem, path: str, start: int, end: int
) -> Iterator[bytes]:
    """Yield chunks of the lines that start in the byte range. Gzip files are read in full."""
    if path.endswith(".gz"):
        with io.BufferedReader(file_system.open_input_stream(path, "gzip")) as stream:
            while chunk := stream.read(BATCH_BYTES) + stream.readline():
                yield chunk
        return
    with io.BufferedReader(file_system.open_input_file(path)) as stream:
        if start:
            stream.seek(start - 1)
            stream.readline()
        while (remaining_bytes := end - stream.tell()) > 0 and stream.peek(1):
            yield stream.read(min(remaining_bytes - 1, BATCH_BYTES)) + stream.readline()
