"""Write pages to WARC archives and read them back, reassembling segmented records."""

import gzip
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    explode_outer,
    isnull,
    length,
    lit,
    md5,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rankcast.errors import InputError
from rankcast.llm.arrays import BATCH_BYTES
from rankcast.llm.corpus import (
    expand_struct,
    skew_aware_join,
    apply_text_udf,
    materialize,
    utf8,
)
from rankcast.llm.warc_format import (
    HTTP_RESPONSE_HEADER,
    encode_chunked,
    format_record,
    extract_http_payload,
    parse_records,
    payload_digest,
)
from rankcast.sources.files import resolve_hadoop_path, list_names

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MAX_SEGMENT_BYTES = 2**23

# Maps each metadata field to the WARC header it is read from in a record's first segment.
_HEADER_FIELDS = {
    "record_type": "warc-type",
    "page_id": "warc-page-id",
    "url": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "content_type": "content-type",
    "stated_digest": "warc-payload-digest",
}
_SEGMENT_SCHEMA = (
    "record_id string, number string, total_length string, block binary, problem string, "
    f"head struct<{', '.join(f'{name} string' for name in _HEADER_FIELDS)}>"
)


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    segment_bytes: int = 2**14,
    chunk_bytes: int = 2**12,
    file_bytes: int = 2**27,
) -> None:
    """Write a record for each row of ``page_id``, ``url`` and ``html`` to ``.warc.gz`` files in a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ID is written
    as a response and the others as revisit records. A response is an HTTP message in chunks of ``chunk_bytes``. Data
    beyond ``segment_bytes`` goes into continuation records, possibly in the next file, so no file holds more than
    ``file_bytes`` of record blocks.

    Null HTML becomes an empty payload, and a null ID or URL omits the corresponding header. Null IDs sort last.
    Duplicate rows produce duplicate records, other columns are ignored, and empty input produces no records.
    """
    if not 1 <= segment_bytes <= min(file_bytes, _MAX_SEGMENT_BYTES) or chunk_bytes < 1:
        raise InputError(
            "chunk_bytes must be at least 1, and segment_bytes from 1 to 8 MiB and within file_bytes"
        )
    pages = pages.select(
        col("page_id").cast("long"), "url", utf8("html").alias("payload")
    )
    pages = pages.withColumn("content", unhex(sha2("payload", 256)))
    pages = pages.withColumn(
        "identity", md5(to_json(struct("page_id", "url", "content")))
    )
    original_identity = F.min(
        struct(isnull("page_id"), "page_id", "identity")
    ).identity.alias("original")
    pages_by_content = pages.where(length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    originals = (
        pages_by_content.agg(original_identity, count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    pages = pages.join(materialize(originals, "originals"), "content", "left")

    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    build_members = partial(
        _build_gzip_members,
        date=date,
        segment_bytes=segment_bytes,
        chunk_bytes=chunk_bytes,
    )
    columns = map(col, ("payload", "page_id", "url", "identity", "original"))
    records = expand_struct(
        pages,
        apply_text_udf(
            lambda *values: zip(map(build_members, *values)),
            "members array<binary>",
            *columns,
        ),
    )
    # The text writer passes bytes through unchanged; its NUL line separator restores each gzip member's last byte.
    lines = records.select(explode("members").alias("member")).select(
        col("member").cast("string")
    )
    lines.write.option("maxRecordsPerFile", file_bytes // segment_bytes).text(
        path, "none", lineSep="\0"
    )
    _rename_archive_files(pages.sparkSession, path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per logical record in the plain or gzipped WARC files under ``path``.

    The columns are ``record_id``, ``record_type``, ``page_id``, ``url``, ``refers_to``, ``n_segments``, ``payload``,
    ``payload_digest`` and ``problem``. Segments may be spread across files, out of order or duplicated. If a segment
    is missing, or a length, chunk framing or digest is invalid, ``problem`` describes the error and the payload is
    null. A corrupt file yields its records up to the corruption, followed by one error row naming the file. Each
    task holds one file in memory at a time.
    """
    schema = StructType.fromDDL(_SEGMENT_SCHEMA)
    files = spark.read.format("binaryFile").load(path).select("path", "content")

    def read_records(segmented: bool) -> DataFrame:
        return files.mapInArrow(
            partial(
                _parse_archives, segmented=segmented, schema=to_arrow_schema(schema)
            ),
            schema,
        )

    # Parsing twice is cheaper than shuffling or persisting the many unsegmented records.
    unsegmented = read_records(False).select(
        "record_id", "head", "block", "problem", lit(1).alias("n_segments")
    )
    records = unsegmented.unionByName(_reassemble_segments(read_records(True)))
    udf_args = utf8("block"), *map(col, ("head", "problem"))
    decoded = apply_text_udf(
        partial(map, _extract_payload),
        "payload binary, payload_digest string, problem string",
        *udf_args,
    )
    page_id = col("head.page_id").try_cast("long").alias("page_id")
    metadata_columns = (
        "record_id",
        "head.record_type",
        page_id,
        "head.url",
        "head.refers_to",
    )
    return expand_struct(records, decoded).select(
        *metadata_columns, "n_segments", "payload", "payload_digest", "problem"
    )


def index_records(records: DataFrame) -> DataFrame:
    """Replace the payload in ``read_archives`` output with ``payload_bytes`` and resolve revisit records.

    A revisit gets the size and digest of the response it refers to, plus that response's page ID as
    ``original_page_id``. All three are null if the response is missing.
    """
    metadata = materialize(
        records.withColumn("payload_bytes", length("payload").cast("long")).drop(
            "payload"
        ),
        "records",
    )
    responses = metadata.where("record_type = 'response'").groupBy(
        col("record_id").alias("refers_to")
    )
    originals = responses.agg(
        F.max(struct("payload_bytes", "payload_digest", "page_id")).alias("original")
    )
    resolved_columns = {
        name: when(col("record_type") == "revisit", col("original")[name]).otherwise(
            col(name)
        )
        for name in ("payload_bytes", "payload_digest")
    }
    # Give records without a reference their own join key, since null keys would all be shuffled to one task.
    keyed = metadata.withColumn(
        "wanted", coalesce("refers_to", concat(lit("-"), "record_id"))
    )
    joined = skew_aware_join(
        keyed, originals.toDF("wanted", "original"), "wanted", "left"
    )
    return joined.withColumns(
        {**resolved_columns, "original_page_id": col("original.page_id")}
    ).drop("wanted", "original")


def _build_gzip_members(
    payload, page_id, url, identity, original, date, segment_bytes, chunk_bytes
) -> list[bytes]:
    """Return a page's records as separate gzip members, each without its last byte (the zero high byte of its size)."""
    record_id = uuid.UUID(identity, version=3)
    common_headers = {"WARC-Date": date, "WARC-Target-URI": url}
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{record_id.urn}>",
        **common_headers,
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original in (None, identity):
        block = HTTP_RESPONSE_HEADER + encode_chunked(payload, chunk_bytes)
    else:
        block, refers_to = (
            HTTP_RESPONSE_HEADER,
            f"<{uuid.UUID(original, version=3).urn}>",
        )
        headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": refers_to,
        }

    first, *rest = (
        block[start : start + segment_bytes]
        for start in range(0, len(block), segment_bytes)
    )
    records = [
        format_record(headers | {"WARC-Segment-Number": 1 if rest else None}, first)
    ]
    for segment_number, segment in enumerate(rest, 2):
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<{uuid.uuid3(record_id, str(segment_number)).urn}>",
            **common_headers,
            "WARC-Segment-Origin-ID": headers["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if segment_number > len(rest) else None
            ),
        }
        records.append(format_record(continuation_headers, segment))
    return [gzip.compress(record, 6, mtime=0).removesuffix(b"\0") for record in records]


def _rename_archive_files(spark: SparkSession, directory: str) -> None:
    """Rename the ``.txt`` output files to ``.warc.gz``, the extension that archive tools expect."""
    for name in list_names(spark, directory):
        if name.endswith(".txt"):
            fs, source_path = resolve_hadoop_path(spark, f"{directory}/{name}")
            if not fs.rename(
                source_path,
                resolve_hadoop_path(
                    spark, f"{directory}/{name.removesuffix('.txt')}.warc.gz"
                )[1],
            ):
                raise OSError(f"could not rename {name} in {directory}")


def _parse_archives(
    batches: Iterator[pa.RecordBatch], segmented: bool, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Parse WARC files, yielding segments if ``segmented`` is true, otherwise unsegmented records and error rows."""
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            for row in _iter_file_rows(path.as_py(), content.as_py()):
                if (row.get("number") is not None) == segmented:
                    rows.append(row)
                    buffered_bytes += len(row["block"]) + 500
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _iter_file_rows(path: str, content: bytes) -> Iterator[dict]:
    try:
        for headers, block in parse_records(content):
            is_continuation = headers.get("warc-type") == "continuation"
            yield {
                "record_id": headers.get("warc-segment-origin-id")
                or headers.get("warc-record-id")
                or path,
                "number": headers.get(
                    "warc-segment-number", "" if is_continuation else None
                ),
                "total_length": headers.get("warc-segment-total-length"),
                "block": block,
                "head": (
                    None
                    if is_continuation
                    else {
                        name: headers.get(header)
                        for name, header in _HEADER_FIELDS.items()
                    }
                ),
            }
    except ValueError as error:
        yield {"block": b"", "problem": f"damaged file {path}: {error}"}


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Concatenate and validate each record's segments in order, returning one row per copy of its first segment."""
    records = segments.groupBy("record_id").agg(
        sort_array(
            collect_set(struct(col("number").try_cast("int").alias("number"), "block"))
        ).alias("parts"),
        F.max("head").alias("head"),
        F.max(col("total_length").try_cast("long")).alias("total_length"),
        count("head").alias("copies"),
    )
    block = array_join(col("parts.block").cast("array<string>"), "").cast("binary")
    is_contiguous = col("parts.number").eqNullSafe(sequence(lit(1), size("parts")))
    problem = when(
        ~is_contiguous | isnull("head") | isnull("total_length"),
        "missing or conflicting segments",
    )
    problem = problem.when(length("block") != col("total_length"), "wrong total length")
    return (
        records.withColumns({"block": block, "n_segments": size("parts")})
        .withColumn("problem", problem)
        .withColumn(
            "copy", explode_outer(array_repeat(lit(True), col("copies").cast("int")))
        )
        .select("record_id", "head", "block", "problem", "n_segments")
    )


def _extract_payload(block: bytes, head: dict | None, problem: str | None) -> tuple:
    """Return ``(payload, digest, problem)`` for a record block. Invalid and revisit records have no payload or digest."""
    if problem or head["record_type"] == "revisit":
        return None, None, problem
    try:
        payload = (
            extract_http_payload(block)
            if (head["content_type"] or "").startswith("application/http")
            else block
        )
    except ValueError as error:
        return None, None, str(error)
    digest = payload_digest(payload)
    algorithm, _, expected_digest = (head["stated_digest"] or "").upper().partition(":")
    if (
        algorithm == "SHA1"
        and len(expected_digest) == len(digest)
        and expected_digest != digest
    ):
        return None, None, "wrong payload digest"
    return payload, digest, None
