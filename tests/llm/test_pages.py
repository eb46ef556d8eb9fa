"""Archives and page texts on small made-up pages."""

import glob
import gzip
import hashlib
import os
import random
import time

from gamelens.llm import html_text, warc


def page_rows(spark):
    long = "<p>" + "same text " * 20 + "</p>"
    return spark.createDataFrame(
        [(1, "http://a.example/1", long), (2, None, long), (3, "http://a.example/\r\n3", "WARC/1.1\r\n\r\n é"), (4, "x", None),
         (5, "y", "short"), (6, "z", "short"), (None, "n", long)], "page_id long, url string, html string")


def test_archives_round_trip_with_revisits(spark):
    pages = page_rows(spark)
    found = warc.archive_pages(pages).collect()
    html = {r.page_id: (r.html or "").encode() for r in pages.collect()}
    got = {r.record_id[10:-1]: r for r in found}
    assert len(found) == 7 and all(r.gap is None for r in found)
    assert all(got[str(i or "")].payload_digest == hashlib.sha256(h).hexdigest() and got[str(i or "")].payload_bytes == len(h)
               for i, h in html.items())
    assert [got[str(i)].record_type for i in (1, 2, 5, 6)] == ["response", "revisit", "response", "response"]
    assert got["2"].refers_to == "<urn:page:1>"
    assert warc.archive_pages(pages.limit(0)).count() == 0


def record(number, body=b"payload"):
    digest = hashlib.sha256(body).hexdigest()
    return (f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: {number}\r\nWARC-Payload-Digest: sha256:{digest}\r\n"
            f"Content-Length: {len(body)}\r\n\r\n").encode() + body + b"\r\n\r\n"


def test_salvage_recovers_records_after_damage():
    # Deliberately corrupted archives, made up for the test.
    a, b, c = record(1), record(2), record(3)
    for damaged in (b.replace(b"payload\r", b"pAyload\r"), b[:-9], b"noise" * 9, b.replace(b"Length: 7", b"Length: 9")):
        found = list(warc.read_records(a + damaged + c))
        assert [type(r) is str for _, r, _ in found] == [False, True, False]
        assert found[1][0] == len(a) and found[1][2] == len(a + damaged)
    members = [gzip.compress(r) for r in (a, b, c)]
    broken = members[1][:30] + b"\x00\x00\x00" + members[1][33:]
    found = list(warc.read_records(members[0] + broken + members[2]))
    assert [r if isinstance(r, str) else r.headers["warc-record-id"] for _, r, _ in found][::2] == ["1", "3"]


def test_reading_time_grows_with_the_archive():
    # Records of made-up bytes that do not compress, one gzip member each.
    body = random.Random(2).randbytes(2_000)
    member = gzip.compress(record(1, body))

    def seconds(members):
        archive = member * members
        begin = time.process_time()
        assert sum(not isinstance(found, str) for _, found, _ in warc.read_records(archive)) == members
        return time.process_time() - begin

    assert seconds(16_000) < 12 * seconds(4_000) + 0.5


def test_large_pages_get_files_of_their_own(spark, monkeypatch, scratch):
    monkeypatch.setattr(warc, "FILE_SHAPES", ((100, 2), (1000, 1), (1 << 40, 1)))
    pages = spark.createDataFrame([(i, None, "x" * size) for i, size in enumerate([5, 5, 5, 200, 300, 5000])],
                                  "page_id long, url string, html string").coalesce(1)
    warc.write_archives(pages, f"{scratch}/archives")
    sizes = [os.path.getsize(path) for path in glob.glob(f"{scratch}/archives/*/part-*")]
    assert len([size for size in sizes if size]) == 5 and sum(size > 5000 for size in sizes) == 1
    files = spark.read.format("binaryFile").load(f"{scratch}/archives/*")
    assert sorted(row.payload_bytes for row in warc.read_archives(files).collect()) == [5, 5, 5, 200, 300, 5000]


ARTICLE = """<html><head><title>t</title><script>var a="</p>";</script></head><body><nav><a href=/>menu</a></nav>
<div class="cookie-notice">We use cookies</div><div id="main-7" class="post-12"><h1>Title &amp; more</h1>
<p>First   paragraph<br>of <b>text</b><p>Second&nbsp;one</p>{0}</div>
<div class="comments"><p>A reader's very long comment {1}</p></div><aside>side</aside><footer>foot</footer></body></html>"""


def test_main_text_without_the_parts_around_it(spark):
    pages = [(i, f"http://h.example/{i}", ARTICLE.format("<p>more words here</p>" * (i % 3), "bla " * 200)) for i in range(6)]
    pages += [(6, None, "just text"), (7, "http://h.example/7", None), (None, "http://other.example", "<p>a<p>b</div>c")]
    found = {r.page_id: r for r in html_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    base = "Title & more\nFirst paragraph of text\nSecond one"
    assert all(found[i].text == base + "\nmore words here" * (i % 3) for i in range(6))
    assert (found[6].text, found[7].text, found[None].text) == ("just text", "", "a\nb\nc")
    assert found[0].n_chars == len(base)


def texts_of(spark, sources, host="h.example"):
    pages = spark.createDataFrame([(i, f"http://{host}/{i}", source) for i, source in enumerate(sources)],
                                  "page_id long, url string, html string")
    return [row.text for row in html_text.extract_main_text(pages).orderBy("page_id").collect()]


def test_nested_and_split_articles_are_whole(spark):
    long = "<p>" + "many words " * 50 + "</p>"
    text = ("many words " * 50).strip()
    nested = f"<body><p>top</p><article><h1>Title</h1><p>Intro</p><div class=content>{long}</div></article></body>"
    split = f"<body><nav>menu</nav><div class=post><div class=first>{long}</div><div class=second><p>The end</p></div></div></body>"
    assert texts_of(spark, [nested]) == [f"Title\nIntro\n{text}"]
    assert texts_of(spark, [split]) == [f"{text}\nThe end"]


def test_no_part_of_an_article_is_lost_for_its_class(spark):
    pages = [f"""<body><header><h1>Site</h1></header><article><header><h1>Title {i}</h1></header>
        <section id=discussion><p>Discussion {i}</p></section><div class="share-price notice">Price {i}</div>
        <p>Text <span class=ad>buy <span>now</span> {i}</span>goes on {i}</p><div class=ad-slot>advert {i}</div>
        <div class=notice>We use cookies</div><div id=comments><p>First! {i}</p></div></article></body>""" for i in range(5)]
    assert texts_of(spark, pages) == [f"Title {i}\nDiscussion {i}\nPrice {i}\nText goes on {i}" for i in range(5)]


def test_pages_of_a_host_vote_on_what_belongs_to_the_article(spark):
    # No element names the article, the menu or the legal line: only other pages tell them apart.
    page = """<body><div class=top><b>Our site</b></div><ul><li><a href=/>Home</a></li><li>News</li></ul>
        <h1>Title {0}</h1><div class="text-{0}"><p>Page {0} has some more words than its menu and legal line</p><ul><li>Point {0}</li></ul></div>
        <p class=small>All rights reserved</p></body>"""
    article = "Title {0}\nPage {0} has some more words than its menu and legal line\nPoint {0}"
    assert texts_of(spark, [page.format(i) for i in range(4)]) == [article.format(i) for i in range(4)]
    assert texts_of(spark, [page.format(0)]) != [article.format(0)]


def test_long_pages_and_an_empty_table(spark):
    long = "<body><article>" + "".join(f"<p>Line {i}</p>" for i in range(30_000)) + "</article>"
    assert texts_of(spark, [long]) == ["\n".join(f"Line {i}" for i in range(30_000))]
    assert texts_of(spark, []) == []
