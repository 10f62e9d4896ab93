"""WARC 1.1 archives in which a repeated payload is stored once, and its other captures are revisit records."""

import base64
import gzip
import hashlib
import io
import math
import re
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from itertools import islice
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    raise_error,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patchloom.llm.floods import SkewProfile
from patchloom.sources import files
from patchloom.sources.scratch import materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"
_HEADER_BYTES = 512
_BATCH_RECORDS = 256
# What a write leaves in its folder until every archive has its name.
_INCOMPLETE_OUTPUT_PATTERN = re.compile(r"_temporary|part-.*\.txt")
_RENAME_THREADS = 32
_RECORD_SCHEMA = (
    "file string, record_type string, record_id string, page_id long, url string, date string, "
    "payload_digest string, refers_to_record string, payload binary"
)


def _distribute_hot_duplicates(
    flooding: DataFrame, originals: DataFrame, archives: int
) -> DataFrame:
    """A flood's rows with ``original`` and ``copy``. They are counted, sent once to an archive, and repeated there."""
    counted = flooding.groupBy(*flooding.columns).count()
    return (
        counted.join(originals.select("digest", "original"), "digest", "left")
        .withColumn(
            "first_copy", expr(f"explode(sequence(1L, least(count, {archives})))")
        )
        .repartition(archives, "capture", "first_copy")
        .withColumn("copy", expr(f"explode(sequence(first_copy, count, {archives}L))"))
        .drop("count", "first_copy")
    )


def resolve_revisits(
    captures: DataFrame, min_bytes: int = 1000, archive_bytes: int = 32 << 20
) -> DataFrame:
    """Decide which ``captures`` (``page_id``, ``url``, binary ``payload``) become revisits, and of which response.

    Of the captures that share a payload of ``min_bytes`` or more, the one with the largest page id, then URL, is
    the response. The others get it as their ``original`` and lose their payload. Only headers are shuffled by
    digest. Payloads move once, by a key of their own, into partitions of about ``archive_bytes``.

    A null payload is empty, and a null id or URL ranks lowest. Each of several equal rows is a capture of its
    own, numbered in ``copy``. Other columns are not returned. Records from archives that already hold revisits
    must pass through :func:`restore_captures` first. A very long payload is one record, even if it overfills its
    archive. An empty table gives no records.
    """
    keyed = (
        captures.select(
            col("page_id").cast("long"),
            "url",
            coalesce("payload", lit(b"")).alias("payload"),
        )
        .withColumns({"digest": F.sha1("payload"), "size": octet_length("payload")})
        .withColumn("capture", F.sha1(to_json(struct("page_id", "url", "digest"))))
    )
    headers = materialize(keyed.drop("payload"))
    census = SkewProfile(
        headers, xxhash64("capture"), col("size") + _HEADER_BYTES, archive_bytes
    )
    eligible = headers.where(col("size") >= min_bytes)
    groups = eligible.groupBy("digest").agg(
        F.max(struct("page_id", "url", "capture")).alias("original"),
        count("*").alias("captures"),
    )
    # Stored, so that adaptive execution can split the join at a hot digest.
    originals = materialize(groups.where("captures > 1"))
    repeats = (
        census.calm(eligible).join(originals, "digest").select("capture", "original")
    )

    archives = max(
        captures.sparkSession.sparkContext.defaultParallelism,
        math.ceil(census.total_bytes / archive_bytes),
    )
    records = (
        census.calm(keyed)
        .repartition(archives, "capture")
        .withColumn(
            "copy",
            row_number()
            .over(Window.partitionBy("capture").orderBy("capture"))
            .cast("long"),
        )
        .join(repeats.repartition(archives, "capture").distinct(), "capture", "left")
    )
    if census.floods:
        records = records.unionByName(
            _distribute_hot_duplicates(census.flooding(keyed), originals, archives)
        )
    original = when(expr("original.capture <> capture OR copy > 1"), col("original"))
    return records.withColumns(
        {"original": original, "payload": when(isnull(original), col("payload"))}
    )


def _make_record_id(capture: str, copy: int, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{capture}/{copy}/{date}').urn}>"


def _encode_target_uri(url: str | None) -> str:
    return quote(url or _PLACEHOLDER_URL, safe=punctuation)


def _format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _serialize_record(record: dict, date: str, content_type: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: {content_type}\r\nContent-Length: {record['size']}\r\n\r\n"
    block = http.encode() + (record["payload"] or b"")
    original = record["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(record["capture"], record["copy"], date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(record["url"]),
        "WARC-Page-ID": record["page_id"],
        "WARC-Payload-Digest": _format_digest(bytes.fromhex(record["digest"])),
        "WARC-Block-Digest": _format_digest(hashlib.sha1(block).digest()),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original["capture"], 1, date),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Truncated": "length",
        }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def write_archives(
    records: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    content_type: str = "text/html; charset=utf-8",
) -> None:
    """Write the result of :func:`resolve_revisits` as ``.warc.gz`` files in a ``folder`` that does not exist yet.

    Every record is a gzip member of its own, with fresh headers: id, date (now, unless ``captured_at`` is given),
    lengths, digests, and the page id in ``WARC-Page-ID``. What a URI may not hold is percent-encoded, and a null
    or empty URL becomes ``about:blank``. The marker ``_SUCCESS`` is written last.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    # Spark's text writer commits each task once, on any file system, but ends every value with a separator. So
    # the separator is the last byte of a gzip member, which is zero below 16 MiB and in an empty member.
    def member(record: dict) -> bytes:
        packed = gzip.compress(
            _serialize_record(record, date, content_type), 6, mtime=0
        )
        return (packed + gzip.compress(b"", mtime=0) if packed[-1] else packed)[:-1]

    @arrow_udf("binary")
    def members(rows: pa.Array) -> pa.Array:
        return pa.array([member(row.as_py()) for row in rows], pa.binary())

    writer = records.select(members(struct("*")).cast("string")).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).text(
        folder, lineSep="\0"
    )
    spark = records.sparkSession
    parts = [
        f"{folder}/{name}"
        for name in files.list_folder(spark, folder)
        if _INCOMPLETE_OUTPUT_PATTERN.fullmatch(name)
    ]
    with ThreadPoolExecutor(_RENAME_THREADS) as pool:
        list(
            pool.map(
                lambda part: files.rename(
                    spark, part, f"{part.removesuffix('.txt')}.warc.gz"
                ),
                parts,
            )
        )
    files.touch(spark, f"{folder}/_SUCCESS")


def _split_records(name: str, content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields, by lower-case name, and the block of each record in a plain or compressed archive."""
    stream = (
        gzip.open(io.BytesIO(content))
        if content.startswith(b"\x1f\x8b")
        else io.BytesIO(content)
    )
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(
                f"{name} has {version[:40]!r} where a WARC record should start"
            )
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            field, _, value = line.decode(errors="replace").partition(":")
            fields[field.lower()] = value.strip()
        block = stream.read(int(fields.get("content-length", 0)))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(
                f"{name} has a record that is cut off or longer than it says"
            )
        yield fields, block


def _normalize_digest(labelled: str | None) -> str | None:
    """A SHA-1 as lower-case hex, whether it was written so or in base 32. Other digests keep their label."""
    algorithm, _, value = (labelled or "").partition(":")
    if algorithm.lower() != "sha1":
        return labelled
    return (
        base64.b32decode(value, casefold=True).hex()
        if len(value) == 32
        else value.lower()
    )


def _parse_record(name: str, fields: dict[str, str], block: bytes) -> dict:
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(b"\r\n\r\n")[2] if is_http else block
    page_id = fields.get("warc-page-id", "")
    return {
        "file": name,
        "record_type": fields["warc-type"],
        "record_id": fields.get("warc-record-id"),
        "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "payload_digest": _normalize_digest(fields.get("warc-payload-digest")),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload": payload if fields["warc-type"] == "response" else None,
    }


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The response and revisit records of the archives in ``folder``, with a response's ``payload`` as stored.

    A task holds one archive as it is on disk and unpacks it record by record. A damaged archive fails the job,
    and a folder whose writing was stopped is refused.
    """
    if any(map(_INCOMPLETE_OUTPUT_PATTERN.fullmatch, files.list_folder(spark, folder))):
        raise ValueError(f"the archives in {folder} were not written to the end")
    arrow_records = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _parse_record(name, fields, block)
            for batch in batches
            for name, content in zip(batch["path"].to_pylist(), batch["content"])
            for fields, block in _split_records(name, content.as_py())
            if fields.get("warc-type") in ("response", "revisit")
        )
        while held := list(islice(records, _BATCH_RECORDS)):
            yield pa.RecordBatch.from_pylist(held, arrow_records)

    archives = spark.read.format("binaryFile").load(
        files.escape_glob(folder), pathGlobFilter="*.{warc,warc.gz}"
    )
    return archives.select("path", "content").mapInArrow(parse, _RECORD_SCHEMA)


def index_records(records: DataFrame) -> DataFrame:
    """The headers from :func:`read_archives`, with every revisit joined to the response that holds its payload.

    Adds ``payload_bytes`` of the full payload and ``refers_to``, the page id of a revisit's response. A response's
    digest is computed from its payload, not believed. If several responses hold the payload the largest page id
    counts; if none does, both columns are null.
    """
    measured = {
        "payload_digest": coalesce(F.sha1("payload"), "payload_digest"),
        "payload_bytes": octet_length("payload").cast("long"),
    }
    headers = materialize(records.withColumns(measured).drop("payload"))
    responses = headers.where("record_type = 'response'")
    originals = responses.groupBy("payload_digest").agg(
        F.max("payload_bytes").alias("payload_bytes"),
        F.max("page_id").alias("refers_to"),
    )
    revisits = headers.where("record_type = 'revisit'").drop("payload_bytes")
    resolved = revisits.join(materialize(originals), "payload_digest", "left")
    return responses.unionByName(resolved, allowMissingColumns=True)


def restore_captures(records: DataFrame, task_bytes: int = 32 << 20) -> DataFrame:
    """The ``page_id``, ``url`` and full ``payload`` of each record from :func:`read_archives`, revisits included.

    The result can go to :func:`resolve_revisits`, to merge archives that were deduplicated separately. The revisits
    of one payload are joined with it in shares that restore about ``task_bytes`` each, however many there are. A
    revisit whose payload no response holds fails the job, since it would otherwise pass for an empty page.
    """
    responses = records.where("record_type = 'response'").select(
        "page_id", "url", "payload"
    )
    revisits = materialize(records.where("record_type = 'revisit'").drop("payload"))
    wanted = materialize(revisits.groupBy("payload_digest").count())
    payloads = responses.select(
        F.sha1("payload").alias("payload_digest"), "payload"
    ).dropDuplicates(["payload_digest"])
    shares = ceil(col("count") * (octet_length("payload") + _HEADER_BYTES) / task_bytes)
    originals = materialize(
        payloads.join(wanted, "payload_digest").withColumn(
            "shares", least(shares, "count")
        )
    )
    copies = originals.selectExpr(
        "payload_digest", "payload", "explode(sequence(0L, shares - 1)) AS share"
    )
    missing = raise_error(
        concat_ws(
            " ", lit("no response holds the payload of revisit"), "record_id", "url"
        )
    )
    restored = (
        revisits.join(
            originals.select("payload_digest", "shares"), "payload_digest", "left"
        )
        .withColumn("share", pmod(xxhash64("record_id", "page_id", "url"), "shares"))
        .join(copies.hint("merge"), ["payload_digest", "share"], "left")
    )
    return responses.union(
        restored.select("page_id", "url", coalesce("payload", missing))
    )
