"""Tests for WARC archives, using round trips and byte-level parsing independent of the library's reader."""

import base64
import gzip
import hashlib
import zlib
from collections import Counter
from datetime import UTC, datetime
from random import Random

import pytest
from pyspark.errors import AnalysisException, PythonException, SparkRuntimeException

from patchloom.llm.warc import (
    index_records,
    read_archives,
    resolve_revisits,
    restore_captures,
    write_archives,
)
from patchloom.sources import files
from tests.llm.corpora import make_materialized_df

CAPTURES_SCHEMA = "page_id long, url string, payload binary"
HOT = "é".encode() * 600
EDGE = b"e" * 1000
SMALL = b"s" * 999
# Synthetic injection cases: a payload that mimics a record boundary and a URL that mimics a header line.
IMPOSTOR = b"\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00\xff" * 40
INJECTED_URL = "http://e.example/a b\r\nX: é"


def members(archive_dir):
    for path in archive_dir.glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            header, _, body = decompressor.decompress(remaining).partition(b"\r\n\r\n")
            # Skip the empty gzip member that follows a record of 16 MiB or more.
            remaining = decompressor.unused_data.removeprefix(
                gzip.compress(b"", mtime=0)
            )
            version, *lines = header.decode().split("\r\n")
            assert version == "WARC/1.1" and body.endswith(b"\r\n\r\n")
            yield dict(line.split(": ", 1) for line in lines), body[:-4]


def collect_index_rows(spark, archive_dir):
    index_df = index_records(read_archives(spark, str(archive_dir)))
    return Counter(
        map(
            tuple,
            index_df.select(
                "page_id", "payload_bytes", "payload_digest", "refers_to"
            ).collect(),
        )
    )


@pytest.fixture(scope="module")
def archived(spark, tmp_path_factory):
    """Write sample archives and return their directory and each capture's (page ID, payload, expected revisit target)."""
    cases = [(page_id, HOT, 60) for page_id in range(60)] + [
        (60, HOT, None),
        (None, HOT, 60),
    ]
    cases += [
        (70, EDGE, 71),
        (71, EDGE, None),
        (72, SMALL, None),
        (73, SMALL, None),
        (74, None, None),
        (75, b"", None),
    ]
    cases += [
        (-80, IMPOSTOR, None),
        (-80, IMPOSTOR, -80),
        (81, b"long " * 4_000_000, None),
        (73, SMALL, None),
    ]
    urls = [None, "", INJECTED_URL, "https://example.org/?q=1"]
    rows = [
        (page_id, urls[(page_id or 0) % 4], payload, "clash", 1)
        for page_id, payload, _ in cases
    ]
    archive_dir = tmp_path_factory.mktemp("warc") / "archives"
    captures_df = make_materialized_df(
        spark, rows, f"{CAPTURES_SCHEMA}, digest string, copy int"
    )
    write_archives(
        resolve_revisits(captures_df),
        str(archive_dir),
        datetime(2024, 5, 6, tzinfo=UTC),
    )
    return archive_dir, [
        (page_id, payload or b"", refers_to) for page_id, payload, refers_to in cases
    ]


def test_captures_round_trip_with_revisit_targets(spark, archived):
    archive_dir, cases = archived
    expected = [
        (page_id, len(payload), hashlib.sha1(payload).hexdigest(), refers_to)
        for page_id, payload, refers_to in cases
    ]
    assert collect_index_rows(spark, archive_dir) == Counter(expected)


def test_records_are_gzip_members_with_valid_headers(archived):
    archive_dir, cases = archived
    records = {
        headers["WARC-Record-ID"]: (headers, block)
        for headers, block in members(archive_dir)
    }
    assert len(records) == len(cases)
    for headers, block in records.values():
        assert (
            int(headers["Content-Length"]) == len(block)
            and headers["WARC-Date"] == "2024-05-06T00:00:00Z"
        )
        assert (
            headers["WARC-Block-Digest"]
            == "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()
        )
        assert "X" not in headers
        if headers["WARC-Type"] == "revisit":
            original_headers, _ = records[headers["WARC-Refers-To"]]
            assert (
                original_headers["WARC-Type"] == "response"
                and block.partition(b"\r\n\r\n")[2] == b""
            )
            assert (
                original_headers["WARC-Payload-Digest"]
                == headers["WARC-Payload-Digest"]
            )
            assert (
                original_headers["WARC-Target-URI"]
                == headers["WARC-Refers-To-Target-URI"]
            )


def test_existing_archives_can_be_deduplicated(spark, tmp_path):
    captures_df = make_materialized_df(
        spark,
        [(page_id, f"https://example.org/{page_id}", HOT) for page_id in range(5)],
        CAPTURES_SCHEMA,
    )
    write_archives(resolve_revisits(captures_df, min_bytes=10**9), f"{tmp_path}/full")
    write_archives(
        resolve_revisits(read_archives(spark, f"{tmp_path}/full")), f"{tmp_path}/lean"
    )
    assert Counter(
        headers["WARC-Type"] for headers, _ in members(tmp_path / "lean")
    ) == {"response": 1, "revisit": 4}
    with pytest.raises(AnalysisException, match="already exists"):
        write_archives(resolve_revisits(captures_df), f"{tmp_path}/full")


def test_merging_deduplicated_archives_preserves_payloads(spark, tmp_path):
    crawls = {
        "first": [(page_id, "a:", HOT) for page_id in range(20)],
        "second": [(30, "b:", HOT), (31, "b:", SMALL)] * 2,
    }
    for name, rows in crawls.items():
        write_archives(
            resolve_revisits(make_materialized_df(spark, rows, CAPTURES_SCHEMA)),
            f"{tmp_path}/{name}",
        )
    records_df = read_archives(spark, f"{tmp_path}/first").union(
        read_archives(spark, f"{tmp_path}/second")
    )
    captures_df = restore_captures(records_df, task_bytes=5000)
    assert Counter(map(tuple, captures_df.collect())) == Counter(
        crawls["first"] + crawls["second"]
    )
    write_archives(resolve_revisits(captures_df), f"{tmp_path}/both")
    assert Counter(
        headers["WARC-Type"] for headers, _ in members(tmp_path / "both")
    ) == {"response": 3, "revisit": 21}


def test_orphaned_revisit_stays_unresolved(spark, tmp_path):
    record = f"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Payload-Digest: sha1:{'AB' * 20}\r\nContent-Length: 0\r\n\r\n"
    (tmp_path / "plain.warc").write_bytes(record.encode() + b"\r\n\r\n")
    assert collect_index_rows(spark, tmp_path) == Counter(
        [(None, None, "ab" * 20, None)]
    )
    with pytest.raises(SparkRuntimeException, match="no response holds"):
        restore_captures(read_archives(spark, str(tmp_path))).collect()


def test_truncated_archive_raises(spark, tmp_path):
    # The record is deliberately truncated: its body is shorter than its Content-Length.
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(b"WARC/1.1\r\nContent-Length: 50\r\n\r\nshort")
    )
    with pytest.raises(PythonException, match="cut off"):
        read_archives(spark, str(tmp_path)).collect()


def test_revisit_resolution_matches_brute_force_on_random_captures(spark, tmp_path):
    rng = Random(3)
    payloads = [rng.randbytes(rng.randrange(995, 1005)) for _ in range(60)]
    rows = [
        (page_id, "a:", rng.choice(payloads))
        for page_id in rng.sample(range(10_000), 300)
    ]
    write_archives(
        resolve_revisits(make_materialized_df(spark, rows, CAPTURES_SCHEMA)),
        f"{tmp_path}/all",
    )
    expected = Counter()
    for page_id, _, payload in rows:
        max_page_id = max(
            other_id for other_id, _, other_payload in rows if other_payload == payload
        )
        refers_to = (
            max_page_id if len(payload) >= 1000 and max_page_id != page_id else None
        )
        expected[
            page_id, len(payload), hashlib.sha1(payload).hexdigest(), refers_to
        ] += 1
    assert (
        collect_index_rows(spark, tmp_path / "all") == expected
        and (tmp_path / "all/_SUCCESS").exists()
    )


def test_interrupted_write_has_no_success_marker_and_fails_on_read(
    spark, tmp_path, monkeypatch
):
    original_rename = files.rename

    def fail_on_first_part(session, path, new_path):
        if "part-00000" in path:
            raise OSError("stopped")
        original_rename(session, path, new_path)

    monkeypatch.setattr(files, "rename", fail_on_first_part)
    records_df = resolve_revisits(
        make_materialized_df(
            spark, [(page_id, "a:", SMALL) for page_id in range(50)], CAPTURES_SCHEMA
        )
    )
    with pytest.raises(OSError, match="stopped"):
        write_archives(records_df, f"{tmp_path}/part")
    assert not (tmp_path / "part/_SUCCESS").exists()
    with pytest.raises(ValueError, match="not written to the end"):
        read_archives(spark, f"{tmp_path}/part")


def test_empty_input_produces_empty_index(spark, tmp_path):
    write_archives(
        resolve_revisits(make_materialized_df(spark, [], CAPTURES_SCHEMA)),
        f"{tmp_path}/none",
    )
    assert not collect_index_rows(spark, tmp_path / "none")
