"""Archives read back to the pages they were written from."""

import io
from hashlib import sha256

import zstandard
from mixlens.llm import warc

DATE = "2024-01-01T00:00:00Z"


def test_pages_survive_the_archive(spark, scratch):
    long = "<p>héllo</p>" * 50
    pages = [
        (5, "http://a.com/ x\r\ny", long), (3, "http://b.com/", long), (9, None, long), (4, "", "small"),
        (6, "http://c.com/", "small"), (7, "http://d.com/", None), (8, "http://é.com/", ""), (1, "u", "\r\n\r\n" * 60),
        (10, "u", "x" * 99), (11, "u", "x" * 99), (12, "u", "x" * 100), (13, "u", "x" * 100), (None, "u", "no key"),
    ]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = warc.write_archive(table, scratch, DATE)
    records = {r.page_id: r for r in warc.read_records(index, scratch).collect()}
    assert len(records) == index.count() == len(pages)
    revisits = {5: 3, 9: 3, 13: 12}
    for page, _, html in pages:
        payload, r = (html or "").encode(), records[page]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), sha256(payload).hexdigest())
        assert r.refers_to == revisits.get(page)
        assert r.record_type == ("revisit" if page in revisits else "response")
        assert r.payload is None if page in revisits else bytes(r.payload) == payload
    one = warc.read_records(index.where("record_id = 12"), scratch).collect()
    assert [bytes(r.payload) for r in one] == [b"x" * 100]


def test_frames_stand_alone_and_ordinary_tools_read_the_whole(scratch, monkeypatch):
    monkeypatch.setattr(warc, "FRAME_BYTES", 500)
    bundle = warc._Bundle(scratch)
    records = [warc.record_bytes(i, "u", bytes([i]) * 200, None, DATE) for i in range(9)]
    places = [bundle.add(r) for r in records]
    bundle.close()
    with open(f"{scratch}/{bundle.name}", "rb") as file:
        packed = file.read()
    frames = warc.read_seek_table(io.BytesIO(packed), len(packed))
    assert len(frames) > 2
    for record, (frame, offset) in zip(records, places):
        at, size = frames[frame]
        plain = zstandard.ZstdDecompressor().decompress(packed[at : at + size])
        assert plain[offset : offset + len(record)] == record
    reader = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(packed), read_across_frames=True)
    assert reader.read() == b"".join(records)


def test_no_pages_make_an_empty_archive(spark, scratch):
    index = warc.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), scratch, DATE)
    assert warc.read_records(index, scratch).count() == 0
