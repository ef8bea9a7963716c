"""Archives: exact round trips and the ZIP directory, ZIP64 included."""

import io
import zipfile
from base64 import b32encode
from hashlib import sha1

from roomlens.llm import warc
from roomlens.session import new_run_dir


class Bytes:
    def __init__(self, data):
        self.data = data

    def size(self):
        return len(self.data)

    def read_at(self, count, offset):
        return self.data[offset: offset + count]


def test_directory_finds_stored_members():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.comment = b"made up"
        z.writestr("a.txt", "alpha")
        z.writestr("packed", "x" * 999, zipfile.ZIP_DEFLATED)
        with z.open(zipfile.ZipInfo("wide"), "w", force_zip64=True) as f:
            f.write(b"beta")
    file = Bytes(out.getvalue())
    assert {k: file.read_at(n, at) for k, (at, n) in warc.zip_members(file).items()} == {"a.txt": b"alpha", "wide": b"beta"}


def test_directory_of_more_than_65535_members():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for i in range(65600):
            z.writestr(str(i), "")
        z.writestr("last", "here")
    file = Bytes(out.getvalue())
    at, n = warc.zip_members(file)["last"]
    assert file.read_at(n, at) == b"here"


def test_round_trip(spark, monkeypatch):
    # made-up pages: equal, null, empty, long, with line breaks in the URL
    texts = ["<p>é</p>", None, "", "<p>é</p>", "z" * 300000, "a\r\n\r\nb", "<p>é</p>", "", "\u2028"]
    df = spark.createDataFrame([(i, f"http://x/{i}\r\nq", t, "extra", 7) for i, t in enumerate(texts)], "page_id long, url string, html string, digest string, refers_to int")
    got = {r.page_id: r for r in warc.archive(df, new_run_dir(spark, "archive-test")).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        raw, first = (t or "").encode(), [t or "" for t in texts].index(t or "")
        r = got[i]
        assert (r.payload_bytes, r.payload_digest) == (len(raw), b32encode(sha1(raw).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if first == i else ("revisit", first))
        assert r.payload == (raw if first == i else None)
    assert warc.archive(df.limit(0), new_run_dir(spark, "archive-test")).count() == 0
