import base64
import gzip
import hashlib
import json
import uuid
import zlib
from collections import Counter

import pytest
from pyspark import TaskContext

from tests.llm import corpus
from threatsift.llm import warc
from threatsift.llm.web_pages import read_page

# All pages and records here are synthetic, and some are intentionally corrupt.
PAGE_HTML = (
    "<html><head><title>Caf&eacute;  menu</title><script>var t='</p>'</script></head><body>"
    "<!-- hidden --><p title='a>b'>Soup &amp;\n<b>bread</b></p><a id=x href=\"/a?b=1&amp;c\">Thé</a>"
)
EXPECTED_TEXT = "Café menu\nSoup & bread\nThé"


def sha1(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def http(body, *headers):
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode("latin-1") + body


def record(name, block, warc_type="response"):
    lines = [
        "WARC/1.1",
        f"warc-type: {warc_type}",
        f"WARC-Record-ID: <urn:test:{name}>",
        "WARC-Date: 2020-02-03T04:05:06Z",
        f"WARC-Target-URI: https://site.example/{name}",
        f"WARC-Block-Digest: {sha1(block or b'')}",
        f"Content-Length: {len(block or b'')}",
    ]
    return "\r\n".join(lines), block


def chunked(body):
    return b"".join(
        b"%x\r\n%s\r\n" % (len(chunk), chunk) for chunk in (body[:9], body[9:], b"")
    )


RECORDS = [
    record(
        "plain", http(PAGE_HTML.encode(), "Set-Cookie: a", "Set-Cookie: é", " folded")
    ),
    record(
        "latin",
        http(
            PAGE_HTML.encode("latin-1"), "Content-Type: text/html; charset=ISO-8859-1"
        ),
    ),
    record(
        "packed",
        http(
            chunked(gzip.compress(PAGE_HTML.encode())),
            "Transfer-Encoding: chunked",
            "Content-Encoding: gzip",
        ),
    ),
    record("long", http(b"<p>word</p>\r\n\r\nWARC/1.1" * 50_000)),
    record("empty", http(b"")),
    record("image", http(bytes(range(256)), "Content-Type: image/png")),
    record("damaged", http(b"not packed", "Content-Encoding: gzip")),
    record("null", None),
    record("request", b"GET / HTTP/1.1\r\n\r\n", "request"),
]


def records(spark, rows):
    df = spark.createDataFrame(rows, "header string, block binary").coalesce(2)
    return corpus.with_conflicting_columns(df)


def test_derived_records_are_linked_and_preserve_headers_and_digests(spark):
    derived_df = warc.derive_records(records(spark, RECORDS))
    assert "Exchange" not in corpus.get_executed_plan(derived_df)
    assert corpus.get_executed_plan(derived_df).count("ArrowEvalPython") == 1
    actual = {
        (row.refers_to[10:-1], row.warc_type): row for row in derived_df.collect()
    }
    texts = {
        name: row.block.decode()
        for (name, warc_type), row in actual.items()
        if warc_type == "conversion"
    }
    long_text = "\n".join(["word\nWARC/1.1"] * 50_000)
    assert texts == {
        "plain": EXPECTED_TEXT,
        "latin": EXPECTED_TEXT,
        "packed": EXPECTED_TEXT,
        "long": long_text,
        "empty": "",
    }

    for (name, warc_type), row in actual.items():
        headers = dict(line.split(": ", 1) for line in row.header.split("\r\n")[1:])
        expected_id = uuid.uuid5(uuid.NAMESPACE_URL, f"<urn:test:{name}>#{warc_type}")
        assert headers["WARC-Record-ID"] == f"<{expected_id.urn}>"
        assert headers["WARC-Refers-To"] == f"<urn:test:{name}>"
        assert headers["WARC-Target-URI"] == f"https://site.example/{name}"
        assert headers["WARC-Block-Digest"] == sha1(row.block)
        assert headers["Content-Length"] == str(len(row.block))
        if warc_type == "metadata":
            conversion = actual.get((name, "conversion"))
            assert headers.get("WARC-Concurrent-To") == (
                conversion and conversion.record_id
            )
            assert ("problem" in json.loads(row.block)) == (
                name in ("image", "damaged", "null")
            )

    metadata = json.loads(actual["plain", "metadata"].block)
    header_lines = [
        f"{field['name']}: {field['value']}" for field in metadata["warc_fields"]
    ]
    assert header_lines == RECORDS[0][0].split("\r\n")[1:]
    assert [field["value"] for field in metadata["http_fields"]] == ["a", "é folded"]
    assert metadata["block_digest"] == sha1(RECORDS[0][1])
    assert metadata["payload_digest"] == sha1(PAGE_HTML.encode())
    assert [metadata[key] for key in ("http_status", "title", "links")] == [
        200,
        "Café menu",
        ["/a?b=1&c"],
    ]


def test_handles_minimal_and_duplicate_responses(spark):
    minimal = ("WARC/1.0\nWARC-Type: response", b"HTTP/1.0 200 OK\n\nhello")
    actual = warc.derive_records(
        records(spark, [minimal, minimal, (None, b"no header")])
    ).collect()
    assert sorted(Counter(row.record_id for row in actual).values()) == [2, 2]
    assert {(row.target_uri, row.date[:4], row.refers_to[:10]) for row in actual} == {
        (None, "1970", "<urn:uuid:")
    }
    assert warc.derive_records(records(spark, [])).count() == 0


@pytest.mark.parametrize("compress", [False, True])
def test_files_round_trip(spark, tmp_path, compress):
    warc.write_archives(records(spark, RECORDS), f"{tmp_path}/crawl", compress)
    actual = warc.read_archives(spark, f"{tmp_path}/crawl").collect()
    assert sorted((row.header, row.block) for row in actual) == sorted(
        (header, block or b"") for header, block in RECORDS
    )


def test_derived_records_round_trip_and_report_oversized_body(spark, tmp_path):
    warc.write_archives(records(spark, RECORDS[:3]), f"{tmp_path}/crawl")
    derived_df = warc.derive_records(
        warc.read_archives(spark, f"{tmp_path}/crawl"), max_body_bytes=100
    )
    warc.write_archives(derived_df, f"{tmp_path}/derived")
    saved_df = warc.read_archives(spark, f"{tmp_path}/derived")
    blocks = [row.block.decode() for row in saved_df.collect()]
    assert (len(blocks), blocks.count(EXPECTED_TEXT)) == (5, 2)
    assert sum("more than 100 bytes" in block for block in blocks) == 1


def test_truncated_file_returns_complete_records_and_error_row(spark, tmp_path):
    members = [
        gzip.compress(b"%s\r\n\r\n%s\r\n\r\n" % (h.encode(), b)) for h, b in RECORDS[:3]
    ]
    (tmp_path / "cut.warc.gz").write_bytes(b"".join(members)[:-60])
    actual = warc.read_archives(spark, str(tmp_path)).collect()
    assert [(row.header, row.block) for row in actual] == [*RECORDS[:2], (None, None)]
    assert actual[-1].problem


@pytest.mark.parametrize(
    "opening", ["<", "<a ", "<!--", "<script", "<p a='", "<a href=x "]
)
def test_unclosed_markup_is_parsed_in_linear_time(opening):
    assert "text" in read_page(opening.encode() * 200_000, None, "")


def test_oversized_content_length_is_reported_before_allocating_memory(spark, tmp_path):
    # This file is synthetic and intentionally corrupt.
    record_template = b"WARC/1.1\r\nContent-Length: %d\r\n\r\nok\r\n\r\n"
    (tmp_path / "damaged.warc").write_bytes(
        record_template % 2 + record_template % 9_999_999_999
    )
    valid_row, corrupt_row = warc.read_archives(spark, str(tmp_path)).collect()
    assert valid_row.block == b"ok" and "larger than a row" in corrupt_row.problem


def test_writes_exactly_one_gzip_member_per_record_despite_task_retry(spark, tmp_path):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("This attempt is lost on purpose")

    df = records(spark, RECORDS).select("header", "block")
    warc.write_archives(df.mapInArrow(fail_once, df.schema), f"{tmp_path}/crawl")
    members = []
    for path in (tmp_path / "crawl").glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            members.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
    expected = (
        b"%s\r\n\r\n%s\r\n\r\n" % (header.encode(), block or b"")
        for header, block in RECORDS
    )
    assert sorted(members) == sorted(expected)
    assert warc.read_archives(spark, f"{tmp_path}/crawl").count() == len(RECORDS)


def test_no_valid_records_creates_empty_directory_that_is_not_overwritten(
    spark, tmp_path
):
    warc.write_archives(records(spark, [(None, b"no header")]), f"{tmp_path}/crawl")
    assert warc.read_archives(spark, f"{tmp_path}/crawl").count() == 0
    with pytest.raises(FileExistsError):
        warc.write_archives(records(spark, RECORDS), f"{tmp_path}/crawl")


@pytest.mark.parametrize("compress", [False, True])
def test_files_too_large_for_a_row_are_streamed(spark, settings, tmp_path, compress):
    settings({"spark.sql.sources.binaryFile.maxLength": "100"})
    archive_dir = tmp_path / "crawl of 100%"
    warc.write_archives(records(spark, RECORDS), str(archive_dir), compress)
    (archive_dir / "cut.warc").write_bytes(
        b"WARC/1.1\r\nContent-Length: 500\r\n\r\n" + bytes(200)
    )
    actual = warc.read_archives(spark, str(archive_dir), whole_file_bytes=100).collect()
    assert [row.problem for row in actual if row.problem] == [
        "the last record is cut short"
    ]
    assert sorted(
        (row.header, row.block) for row in actual if not row.problem
    ) == sorted((header, block or b"") for header, block in RECORDS)
