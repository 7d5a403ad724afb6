"""Archives of pages without keys, and packed archives with members of every size, made up for the test."""

import random
import time

from tablecraft.llm import warc
from tablecraft.sources.workspace import work_dir


def test_pages_without_a_key(spark):
    rows = [(None, "u", "alone"), (None, "u", "shared"), (3, "u", "shared"), (2, None, "shared"), (None, None, None), (None, None, "")]
    path = work_dir(spark, "archive")
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    got = sorted((r.page_id or "", r.record_type, r.refers_to or "", r.payload_bytes) for r in warc.read_archive(spark, path).collect())
    assert got == [
        ("", "response", "", 0), ("", "response", "", 0), ("", "response", "", 5), ("", "revisit", "2", 6), ("2", "response", "", 6), ("3", "revisit", "2", 6)
    ]


def test_no_pages(spark):
    path = work_dir(spark, "archive")
    warc.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.read_archive(spark, path).count() == 0


def test_packed_members_of_every_size():
    rng = random.Random(3)
    sizes = [0, 1, warc.GZIP_BLOCK - 700, warc.GZIP_BLOCK, 5 * warc.GZIP_BLOCK + 1, 10]
    made = [warc.record(str(i), "", rng.randbytes(n), None, "2024-01-01T00:00:00Z") for i, n in enumerate(sizes)]
    found = list(warc.salvage(warc.packed(made)))
    assert [len(fields["block"].partition(warc.END)[2]) for fields, *_ in found] == sizes


def test_reading_time_follows_the_size_of_the_file():
    member = warc.packed([warc.record("1", "", b"page " * 200, None, "2024-01-01T00:00:00Z")])
    padding = random.Random(1).randbytes(20_000)
    large = warc.packed([warc.record("2", "", padding, None, "2024-01-01T00:00:00Z")])

    def seconds(times):
        data = (member + large) * times
        start = time.process_time()
        assert sum(1 for _ in warc.salvage(data)) == 2 * times
        return time.process_time() - start

    seconds(100)
    assert seconds(3200) < 10 * seconds(800) + 0.5  # in proportion it would be 4 times; by the square, 16
