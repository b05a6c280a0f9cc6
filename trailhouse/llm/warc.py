"""Read and write WARC archives using a Parquet index.

The index stores each record's file, offset, length, URL and digest. It is populated on write, or
built in a single scan for files produced by an external crawler. Reads take any subset of the
index and fetch only those records, coalesced into a few large byte-range requests.

Tasks access archives through Arrow file systems, so the folder can be on a shared mount, HDFS or
an object store. Each task attempt writes its own files, and Spark commits index rows only for the
successful attempt, so orphaned files from a lost executor are never read.
"""

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sha2, struct, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from trailhouse.llm import http_bodies, warc_records
from trailhouse.llm.rows import stored, join_group_rows
from trailhouse.operators.skew import lookup_join
from trailhouse.session import parallelism
from trailhouse.sources import files
from trailhouse.tasks import (
    BATCH_BYTES,
    Batches,
    map_batches,
    resolve_arrow_file_system,
)
from trailhouse.workspace import materialized

_METADATA_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "refers_to": pa.int64(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
}
_LOCATION_FIELDS = {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
_INDEX_SCHEMA = pa.schema(
    _METADATA_FIELDS
    | _LOCATION_FIELDS
    | {
        "record_id": pa.string(),
        "sha256": pa.binary(),
        "original": pa.struct(_LOCATION_FIELDS),
    }
)
_RECORDS_SCHEMA = pa.schema(_METADATA_FIELDS | {"payload": pa.binary()})

_PAGE_KEY_COLUMNS = ("page_id", "url")
_PAGE_FIELD = "Page-ID"
_REFERRED_PAGE_FIELD = "Refers-To-Page-ID"
# Reading through a gap of this size costs about as much as issuing another request.
_LARGEST_GAP, _LARGEST_READ = 256 << 10, 8 << 20
_INDEX_ENTRIES_PER_BATCH = 4096


@dataclass(frozen=True)
class WarcArchive:
    """An archive under ``folder``, with gzipped WARC files in ``records`` and an index in ``index``.

    If ``crawl`` is set, WARC files are read recursively from that path instead. It can be read-only.
    """

    spark: SparkSession
    folder: str
    crawl: str | None = None

    def write(
        self,
        pages: DataFrame,
        min_revisit_bytes: int = 0,
        file_bytes: int = 1 << 30,
        captured: datetime | None = None,
    ) -> None:
        """Write a new archive with one record per row of ``pages``, dated ``captured`` (default: now).

        The payload is the UTF-8 encoded ``html``, or empty if it is null. Payloads of at least
        ``min_revisit_bytes`` are deduplicated: the row with the largest ``page_id`` (nulls lowest)
        becomes a response record, and all others, including its exact duplicates, become revisits.
        Duplicates are combined before the only payload shuffle, so they do not cause skew.
        """
        self._require_no_index()
        date = (
            (captured or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        files.make_folder(self.spark, self._records_folder)
        write_fn = partial(_write_records, self._records_folder, file_bytes, date)
        index_schema = from_arrow_schema(_INDEX_SCHEMA)

        payload = coalesce("html", lit("")).cast("binary")
        df = pages.select(col("page_id").cast("long"), "url", payload.alias("payload"))
        df = df.withColumn("sha256", unhex(sha2("payload", 256)))
        should_dedup = F.length("payload") >= min_revisit_bytes
        latest = F.max(struct("page_id", "url", "payload")).alias("page")
        deduped = (
            df.where(should_dedup)
            .groupBy("sha256")
            .agg(latest)
            .select("page.*", "sha256")
        )
        if min_revisit_bytes > 0:
            deduped = deduped.unionByName(df.where(~should_dedup))
        responses = materialized(
            map_batches(deduped, write_fn, index_schema), "responses"
        )
        revisits = map_batches(
            _find_revisits(df.where(should_dedup), responses), write_fn, index_schema
        )
        responses.unionByName(revisits).write.parquet(self._index_folder)

    def build_index(self) -> None:
        """Index the HTTP response and revisit records in externally written ``.warc.gz`` files.

        Each record must be a separate gzip member. Tasks stream whole files, and payloads are not
        shuffled. Revisits are joined to responses by digest; ``original`` is null if there is no
        match. ``page_id`` is null if the record does not specify one. Corrupt files raise an error.
        """
        self._require_no_index()
        options = {"recursiveFileLookup": True, "pathGlobFilter": "*.warc.gz"}
        paths = self.spark.read.load(
            self._records_folder, "binaryFile", **options
        ).select("path")
        scan_fn = partial(_index_files, self._records_folder)
        entries = materialized(
            map_batches(paths, scan_fn, from_arrow_schema(_INDEX_SCHEMA)), "entries"
        )
        responses = entries.where("record_type = 'response'")
        inherited_cols = ("original", "payload_bytes", "sha256")
        originals = (
            responses.withColumn("original", struct(*_LOCATION_FIELDS))
            .groupBy("payload_digest")
            .agg(F.min(struct(*inherited_cols)).alias("first"))
            .select("payload_digest", "first.*")
        )
        revisits = entries.where("record_type = 'revisit'").drop(*inherited_cols)
        revisits = lookup_join(revisits, originals, ["payload_digest"], "left")
        responses.unionByName(revisits).write.parquet(self._index_folder)

    def index(self) -> DataFrame:
        """Return one index row per record. For revisits, ``original`` is the response's location."""
        return self.spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            self._index_folder
        )

    def records(self, selection: DataFrame | None = None) -> DataFrame:
        """Read the records in a ``selection`` of the index (default: all), reparsing their metadata.

        Responses include their ``payload``, which is verified against the indexed digest. Revisits
        have a null payload and report the size and digest of the payload they refer to.
        """
        selection = self.index() if selection is None else selection
        return self._fetch(selection, struct(*_LOCATION_FIELDS), as_pages=False)

    def pages(self, selection: DataFrame | None = None) -> DataFrame:
        """Return ``page_id``, ``url`` and ``html`` for the selected records, resolving revisits.

        Decodes chunked transfer encoding, gzip and the charset. ``html`` is null for any other
        compression, and for revisits whose response is missing from the archive.
        """
        selection = self.index() if selection is None else selection
        location = coalesce("original", struct(*_LOCATION_FIELDS))
        fetched = self._fetch(selection, location, as_pages=True)
        return fetched.select(
            "page_id", "url", col("payload").cast("string").alias("html")
        )

    def _fetch(
        self, selection: DataFrame, location: Column, as_pages: bool
    ) -> DataFrame:
        """Read records in sorted partitions that stay balanced even if many rows share a location."""
        passthrough_cols = _PAGE_KEY_COLUMNS if as_pages else ()
        entries = selection.select(
            location.alias("at"), "record_id", "payload_digest", *passthrough_cols
        )
        entries = (
            entries.repartitionByRange(
                parallelism(self.spark), "at.file", "at.offset", "record_id"
            )
            .select("at.*", "payload_digest", *passthrough_cols)
            .sortWithinPartitions("file", "offset")
        )
        read_fn = partial(_read_records, self._records_folder, as_pages)
        return map_batches(entries, read_fn, from_arrow_schema(_RECORDS_SCHEMA))

    def _require_no_index(self) -> None:
        if files.exists(self.spark, self._index_folder):
            raise FileExistsError(f"{self.folder} holds an archive already")

    @property
    def _records_folder(self) -> str:
        return files.qualify_path(self.spark, self.crawl or f"{self.folder}/records")

    @property
    def _index_folder(self) -> str:
        return f"{self.folder}/index"


def coalesce_reads(entries: Iterable[dict]) -> Iterator[list[dict]]:
    """Group nearby entries into range reads. Entries must be from one file and sorted by offset."""
    group: list[dict] = []
    for entry in entries:
        if group and (
            entry["offset"] - _end(group[-1]) > _LARGEST_GAP
            or _end(entry) - group[0]["offset"] > _LARGEST_READ
            or len(group) == _INDEX_ENTRIES_PER_BATCH
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def _find_revisits(df: DataFrame, responses: DataFrame) -> DataFrame:
    """Return all but the latest row per payload, each with the index entry of its ``response``."""
    members = stored(df.drop("payload"), "payloads")
    groups = members.groupBy("sha256").agg(
        F.max(struct("page_id", "url", "row_no")).row_no.alias("latest"),
        count("*").alias("n_rows"),
    )
    entries = responses.select("sha256", struct("*").alias("response"))
    duplicate_groups = materialized(
        groups.where("n_rows > 1").join(entries, "sha256"), "shared_payloads"
    )
    duplicates = join_group_rows(members, duplicate_groups, ["sha256"], "n_rows").where(
        "row_no != latest"
    )
    return duplicates.select("page_id", "url", "response").hint("rebalance")


def _write_records(
    folder: str, file_bytes: int, date: str, batches: Batches
) -> Batches:
    file_system, path = resolve_arrow_file_system(folder)
    rows = (row for batch in batches for row in batch.to_pylist())
    entries = []
    for first_row in rows:
        file_name = f"{uuid.uuid4().hex}.warc.gz"
        with file_system.open_output_stream(
            f"{path}/{file_name}", None, BATCH_BYTES
        ) as stream:
            offset = stream.write(_encode_warcinfo(file_name, date))
            for row in chain([first_row], rows):
                entry, member = _encode_record(row, date)
                entries.append(
                    entry | {"file": file_name, "offset": offset, "length": len(member)}
                )
                offset += stream.write(member)
                if len(entries) == _INDEX_ENTRIES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)
                    entries = []
                if offset >= file_bytes:
                    break
    yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)


def _encode_warcinfo(file_name: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return warc_records.encode(
        fields, b"software: trailhouse\r\nformat: WARC File Format 1.1\r\n"
    )


def _encode_record(row: dict, date: str) -> tuple[dict, bytes]:
    """Return the index entry and encoded record for a row with a ``payload`` or a ``response``."""
    payload = row.pop("payload", b"")
    response = row.pop("response", None)
    entry = row | {"record_id": f"<{uuid.uuid4().urn}>"}
    if response:
        original = {name: response[name] for name in _LOCATION_FIELDS}
        entry = (
            response | entry | {"refers_to": response["page_id"], "original": original}
        )
    else:
        entry |= {
            "payload_bytes": len(payload),
            "payload_digest": warc_records.digest(payload),
        }
    entry["record_type"] = "revisit" if response else "response"
    fields = {
        "WARC-Type": entry["record_type"],
        "WARC-Record-ID": entry["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": warc_records.to_target_uri(entry["url"]),
        "WARC-Payload-Digest": f"sha1:{entry['payload_digest']}",
        "Content-Type": "application/http; msgtype=response",
        _PAGE_FIELD: entry["page_id"],
    }
    if response:
        fields |= {
            "WARC-Profile": warc_records.REVISIT_PROFILE,
            "WARC-Refers-To": response["record_id"],
            "WARC-Refers-To-Target-URI": warc_records.to_target_uri(response["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Truncated": "length",
            _REFERRED_PAGE_FIELD: response["page_id"],
        }
    block = warc_records.build_http_headers(entry["payload_bytes"]) + payload
    return entry, warc_records.encode(fields, block)


def _index_files(folder: str, batches: Batches) -> Batches:
    paths = (path for batch in batches for path in batch["path"].to_pylist())
    entries = (
        entry
        for path in paths
        for entry in _scan_index_entries(folder, path.removeprefix(f"{folder}/"))
    )
    while chunk := list(islice(entries, _INDEX_ENTRIES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, _INDEX_SCHEMA)


def _scan_index_entries(folder: str, file_name: str) -> Iterator[dict]:
    file_system, path = resolve_arrow_file_system(folder)
    offset = 0
    with file_system.open_input_stream(
        f"{path}/{file_name}", None, BATCH_BYTES
    ) as stream:
        try:
            for length, record in warc_records.scan(stream):
                is_http = record.fields.get("content-type", "").startswith(
                    "application/http"
                )
                if is_http and record.fields.get("warc-type") in (
                    "response",
                    "revisit",
                ):
                    yield _record_to_row(record) | {
                        "file": file_name,
                        "offset": offset,
                        "length": length,
                        "record_id": record.fields.get("warc-record-id"),
                        "sha256": hashlib.sha256(record.payload).digest(),
                    }
                offset += length
        except ValueError as error:
            raise ValueError(f"{file_name} at {offset}: {error}") from error


def _read_records(folder: str, as_pages: bool, batches: Batches) -> Batches:
    rows, n_bytes = [], 0
    for entry, member in _read_gzip_members(
        folder, (row for batch in batches for row in batch.to_pylist())
    ):
        try:
            record = warc_records.decode(member)
            row = _record_to_row(record)
            if row["payload_digest"] != entry["payload_digest"]:
                raise ValueError("the payload is not the one that the index names")
        except ValueError as error:
            raise ValueError(
                f"{entry['file']} at {entry['offset']}: {error}"
            ) from error
        payload = record.payload if row["record_type"] == "response" else None
        if as_pages:
            row |= {name: entry[name] for name in _PAGE_KEY_COLUMNS}
            payload = payload and http_bodies.decode_body_to_utf8(
                record.http_fields, payload
            )
        rows.append(row | {"payload": payload})
        n_bytes += len(member) + len(payload or b"")
        if n_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
            rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)


def _read_gzip_members(
    folder: str, entries: Iterable[dict]
) -> Iterator[tuple[dict, bytes]]:
    file_system, path = resolve_arrow_file_system(folder)
    for file_name, file_entries in groupby(entries, itemgetter("file")):
        with file_system.open_input_file(f"{path}/{file_name}") as file:
            for group in coalesce_reads(file_entries):
                start = group[0]["offset"]
                content = file.read_at(_end(group[-1]) - start, start)
                for entry in group:
                    yield entry, content[entry["offset"] - start : _end(entry) - start]


def _record_to_row(record: warc_records.Record) -> dict:
    fields = record.fields
    if fields["warc-type"] == "revisit":
        content_length = record.http_fields.get("content-length", "")
        size = int(content_length) if content_length.isdecimal() else None
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    else:
        size = len(record.payload)
        digest = warc_records.digest(record.payload)
    page_id, refers_to = (
        fields.get(name.lower()) for name in (_PAGE_FIELD, _REFERRED_PAGE_FIELD)
    )
    return {
        "page_id": page_id and int(page_id),
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": size,
        "payload_digest": digest,
    }


def _end(entry: dict) -> int:
    return entry["offset"] + entry["length"]
