import base64
import gzip
import hashlib
import re

import pytest

from jobmart.llm import warc
from tests.llm.corpus import create_documents_df, generate_text, to_multiset

PAGES = [
    (7, "<p>same</p>", "https://example.org/7"),
    (3, "<p>same</p>", "https://example.org/é 3\r\nWARC-Type: forged"),
    (3, "<p>same</p>", "https://example.org/é 3\r\nWARC-Type: forged"),
    (None, "<p>same</p>", None),
    (4, None, ""),
    (5, "", "https://example.org/5"),
    (6, "한글\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n", None),
    (8, generate_text(1, 400_000), "https://example.org/8"),
]


def pages(spark, rows=PAGES):
    extra_columns_df = (
        create_documents_df(
            spark, [(page_id, None) for page_id, _, _ in rows if page_id]
        )
        .drop("text")
        .withColumnRenamed("doc_id", "page_id")
    )
    pages_df = spark.createDataFrame(rows, "page_id long, html string, url string")
    return pages_df.join(
        extra_columns_df.dropDuplicates(["page_id"]), "page_id", "left"
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("warc")
    return output_dir, warc.write_warc(pages(spark), str(output_dir))


def test_records_round_trip_as_responses_and_revisits(archive):
    refers_to = {7: 3, None: 3, 5: 4}
    expected = [
        (
            page_id,
            len(payload := (html or "").encode()),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "revisit" if page_id in refers_to else "response",
            refers_to.get(page_id),
        )
        for page_id, html, _ in PAGES
    ]
    records_df = warc.read_records(archive[1])[
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    ]
    assert to_multiset(records_df.collect()) == to_multiset(expected)


def test_read_pages_resolves_revisits_to_original_html(archive):
    actual = warc.read_pages(
        archive[1].where("page_id IN (5, 6, 7)"), archive[1]
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (5, "https://example.org/5", ""),
        (6, "urn:page:6", PAGES[6][1]),
        (7, "https://example.org/7", "<p>same</p>"),
    ]


def test_archives_are_valid_warc_and_revisits_reference_stored_responses(archive):
    headers = []
    for path in (archive[0] / "archives").iterdir():
        remaining = gzip.decompress(path.read_bytes())
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            assert header.startswith(b"WARC/1.1\r\n")
            headers.append(
                dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode("ascii")))
            )
            length = int(headers[-1]["Content-Length"])
            assert remaining[length : length + 4] == b"\r\n\r\n"
            remaining = remaining[length + 4 :]
    response_ids = {
        fields["WARC-Record-ID"]
        for fields in headers
        if fields["WARC-Type"] == "response"
    }
    referenced_ids = [
        fields["WARC-Refers-To"]
        for fields in headers
        if fields["WARC-Type"] == "revisit"
    ]
    assert len(referenced_ids) == 3 and set(referenced_ids) <= response_ids


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    index_df = warc.write_warc(
        pages(spark, PAGES[:6]), str(tmp_path), min_revisit_bytes=1
    )
    assert {
        row.page_id for row in index_df.where("record_type = 'revisit'").collect()
    } == {7, None}


def test_empty_input_writes_empty_dataset_and_rejects_overwrite(spark, tmp_path):
    assert (
        warc.read_records(warc.write_warc(pages(spark, []), str(tmp_path))).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        warc.write_warc(pages(spark, []), str(tmp_path))


def test_coalesces_nearby_byte_ranges_up_to_max_bytes():
    byte_ranges = [(0, 10), (10, 10), (25, 10), (35, 10), (100, 500), (600, 1)]
    groups = list(warc.coalesce_byte_ranges(byte_ranges, max_gap=5, max_bytes=40))
    assert groups == [
        byte_ranges[:3],
        [byte_ranges[3]],
        [byte_ranges[4]],
        [byte_ranges[5]],
    ]
