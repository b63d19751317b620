"""Test that WARC archives round-trip exactly and that only corrupted records are lost.

All pages and URLs are synthetic, and archives are deliberately corrupted for testing.
"""

import gzip
import hashlib
import io
import random
from collections import Counter
from itertools import accumulate

import pytest

from parcelproof.llm.warc import read_archives, resolve_revisits, write_archives
from parcelproof.llm.warc_format import (
    Gap,
    Record,
    gzip_member,
    serialize_record,
    recover_records,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    generate_text,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_record(record_id: int, block: bytes) -> bytes:
    return serialize_record(
        {"WARC-Type": "resource", "WARC-Record-ID": f"<urn:x:{record_id}>"}, block
    )


def read_blocks_and_gaps(
    archive: bytes, limit: int = 2**20
) -> tuple[list[bytes], list[Gap]]:
    """Return the record blocks and gaps, asserting that records and gaps cover the archive."""
    entries = list(recover_records(io.BytesIO(archive), limit))
    spans = list(dict.fromkeys(entry[:2] for entry in entries))
    assert [*(start for start, _ in spans), len(archive)] == [
        0,
        *accumulate(size for _, size in spans),
    ]
    blocks = [entry.block for entry in entries if isinstance(entry, Record)]
    return blocks, [entry for entry in entries if isinstance(entry, Gap)]


@pytest.mark.parametrize(
    ("damage", "problem"),
    [
        (lambda r: r.replace(b"WARC/1.1", b"WARC/9.9"), "no version line"),
        (lambda r: r.replace(b"Length: 6", b"Length: six"), "no content length"),
        (lambda r: r.replace(b"Length: 6", b"Length: 9"), "wrong content length"),
        (lambda r: r.replace(b"Length: 6", b"Length: 99999999999"), "truncated record"),
        (lambda r: r.replace(b"WARC-Type:", b"WARC-Type"), "malformed header"),
        (lambda r: r[:55], "malformed header"),
        (lambda r: r.replace(b"Record-ID", b"Note"), "no record type or id"),
        (lambda r: r.replace(b"middle", b"muddle"), "wrong block digest"),
        (lambda r: gzip_member(r)[:-8] + bytes(8), "corrupt gzip member"),
        (lambda r: gzip_member(r.replace(b"middle", b"muddle")), "wrong block digest"),
        (lambda r: gzip_member(b"no record"), "no version line"),
        (lambda r: gzip_member(make_record(1, bytes(2**22))), "record too large"),
    ],
)
def test_validation_failure_quarantines_only_the_invalid_record(damage, problem):
    first = make_record(0, b"first")
    corrupted = damage(make_record(1, b"middle"))
    archive = (
        first
        + corrupted
        + make_record(2, b"plain")
        + gzip_member(make_record(3, b"zipped"))
    )
    gap = Gap(len(first), len(corrupted), problem)
    assert read_blocks_and_gaps(archive) == ([b"first", b"plain", b"zipped"], [gap])


@pytest.mark.parametrize("stored", [gzip_member, bytes], ids=["compressed", "plain"])
def test_random_corruption_never_drops_intact_records_or_yields_invalid_ones(stored):
    rng = random.Random(1)
    blocks = [generate_text(rng, rng.choice([1, 30, 400])).encode() for _ in range(8)]
    for _ in range(150):
        members = [
            stored(make_record(index, block)) for index, block in enumerate(blocks)
        ]
        corrupted = rng.sample(range(8), 3)
        for index in corrupted:
            start = rng.randrange(len(members[index]))
            suffix = members[index][start + rng.choice([0, 1, 50, 10**6]) :]
            members[index] = (
                members[index][:start] + rng.randbytes(rng.randrange(9)) + suffix
            )
        recovered, _ = read_blocks_and_gaps(b"".join(members))
        assert recovered == [
            b for n, b in enumerate(blocks) if n not in corrupted or b in recovered
        ]


def test_reads_records_from_other_warc_writers():
    inner = make_record(0, b"inner") + gzip_member(make_record(1, b"inner"))
    digest = hashlib.sha256(b"old").hexdigest().encode()
    legacy = (
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:2>\r\nNote: two\r\n\tlines\r\n"
        b"WARC-Block-Digest: SHA256:"
        + digest
        + b"\r\nContent-Length:3\r\n\r\nold\r\n\r\n"
    )
    assert read_blocks_and_gaps(make_record(3, inner) + gzip.compress(legacy * 2)) == (
        [inner, b"old", b"old"],
        [],
    )
    assert next(recover_records(io.BytesIO(legacy), 99)).headers["note"] == "two lines"


def test_recovers_record_after_invalid_prefix_of_varying_length():
    for length in range(8180, 8200):
        blocks, (gap,) = read_blocks_and_gaps(b"?" * length + make_record(0, b"found"))
        assert (blocks, gap.length) == ([b"found"], length)


def test_pages_round_trip_with_revisits_at_size_threshold(spark, as_if_large, tmp_path):
    large, small = "é" * 500, "x" * 999
    rows = [
        (n, f"https://site.invalid/{n}", html) for n, html in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (n, "https://site.invalid/copy", large) for n in (None, *range(20, 50), 49)
    ]
    rows += [(60, None, small), (61, "https://site.invalid/a b\r\nWARC-Type: é", small)]
    output_dir = f"{tmp_path}/new folder"
    pages = with_conflicting_columns(
        make_df(spark, PAGES_SCHEMA, rows), "payload content original"
    )
    assert write_archives(pages, output_dir) == len(rows)

    actual = resolve_revisits(read_archives(spark, output_dir)).collect()
    payloads = Counter(
        (row.page_id, (row.original or row).payload.decode()) for row in actual
    )
    assert payloads == Counter((page_id, html or "") for page_id, _, html in rows)
    revisit_rows = (row for row in actual if row.record_type == "revisit")
    revisits = {
        row.page_id: (row.original.page_id, row.payload) for row in revisit_rows
    }
    assert revisits == dict.fromkeys([None, *range(20, 49)], (49, b""))
    urls = {row.page_id: row.url for row in actual}
    assert urls[60] == "about:blank"
    assert urls[61] == "https://site.invalid/a%20b%0D%0AWARC-Type:%20%C3%A9"

    archives = list((tmp_path / "new folder").iterdir())
    assert all(archive.name.endswith(".warc.gz") for archive in archives)
    decompressed = b"".join(
        gzip.decompress(archive.read_bytes()) for archive in archives
    )
    assert decompressed.count(b"WARC/1.1\r\n") == len(rows)
    with pytest.raises(FileExistsError):
        write_archives(pages, output_dir)


def test_corrupt_response_yields_gap_row_and_unresolved_revisit(spark, tmp_path):
    pages = make_df(
        spark,
        PAGES_SCHEMA,
        [(2, "b", "x" * 1000), (1, "a", "x" * 1000), (3, "c", "other")],
    )
    write_archives(pages.coalesce(1), str(tmp_path))
    response = read_archives(spark, tmp_path).filter("page_id = 2").first()
    with open(response.archive.removeprefix("file:"), "r+b") as archive:
        archive.seek(response.offset + 40)
        archive.write(b"damage")
    (tmp_path / "empty.warc").touch()

    actual = {
        row.page_id: row
        for row in resolve_revisits(read_archives(spark, tmp_path)).collect()
    }
    assert actual[None][:4] == (*response[:3], "corrupt gzip member")
    assert (actual[1].record_type, actual[1].original) == ("revisit", None)
    assert actual[3].payload == b"other"


def test_empty_input_round_trips(spark, tmp_path):
    assert write_archives(make_df(spark, PAGES_SCHEMA, []), str(tmp_path)) == 0
    assert resolve_revisits(read_archives(spark, tmp_path)).collect() == []
