"""Hand-written pages through the three extractors (all markup is made up for the test)."""

import datetime as dt

import pyarrow as pa
import pytest

from linkrec.operators import extract
from linkrec.plans import pages as jobs
from linkrec.session import BATCH_CONF, PAGES_PER_BATCH

LISTING = """<ul id="itemsStream">
  <li class="iC"><div class="article dC" data-id="101">
    <div class="diggbox"><a><span>42</span></a></div>
    <div class="m-reset-margin">
      <h2><a href="http://news.example/link/101/tea/" title="Tea &amp; cake">ignored</a></h2>
    </div>
    <div class="fix-tagline"><a>@ann</a> <a class="tag">#food</a> <a class="tag">#food</a>
      <a class="tag">#Food</a> <a class="tag">#</a> <a class="tag">more</a></div>
    <div class="description"><p>First   part.</p><p>Second part.</p></div>
    <a><i class="fa-comments-o"></i> 7 komentarzy</a>
    <time datetime="2016-01-10T12:34:56+01:00"></time>
  </div></li>
  <li class="iC"><div class="article dC" data-id="102">
    <div class="diggbox"><a><span>+</span></a></div></div></li>
  <li class="iC"><div class="banner">no id</div></li>
  <li class="iC"><div class="article dC" data-id="103">
    <div class="diggbox"><a><span>-5</span></a></div>
    <div class="fix-tagline"><a>@@bob</a></div>
    <a><i class="fa-comments-o"></i> skomentuj</a>
    <time datetime="2016-01-10T12:34"></time>
  </div></li>
  <li class="iC"><div class="article dC" data-id="104">
    <div class="diggbox"><a><span>99999999999</span></a></div>
    <div class="fix-tagline"><a>@cy</a></div>
    <a><i class="fa-comments-o"></i> 1 234 komentarze</a>
    <time datetime="2016-01-10T12:34:56Z"></time>
  </div></li>
  <li class="iC"><div class="article dC" data-id="105">
    <div class="diggbox"><a><span>1.2k</span></a></div>
    <div class="fix-tagline"><a>@dee</a></div>
    <time datetime="2016-01-10T12:34:56Z"></time>
  </div></li>
</ul>"""

POST_PAGE = """<ul id="itemsStream" class="comments-stream">
  <li class="iC">
    <div data-id="9001"><a class="showProfileSummary">bob</a>
      <time datetime="2016-01-10T13:00:00+01:00"></time>
      <p class="vC" data-vcp="+5" data-vcm="-2"></p>
      <div class="text"><cite>quoted</cite>Nice find<div class="media-content">pic</div><div class="votersContainer">cy</div></div>
    </div>
    <ul class="sub">
      <li><div data-id="9002"><a class="showProfileSummary">cy</a>
        <time datetime="2016-01-10T13:05:00+01:00"></time>
        <p class="vC" data-vcp="0" data-vcm="0"></p>
        <div class="text">@<a class="showProfileSummary">bob</a>: agreed</div></div></li>
      <li>show more</li>
      <li><div data-id="9003"><a class="showProfileSummary">dee</a>
        <time datetime="2016-01-10T13:09:00+01:00"></time>
        <p class="vC" data-vcp="+1" data-vcm="0"></p>
        <div class="text">Komentarz usunięty przez autora</div></div></li>
      <li class="iC"><div data-id="9004"><a class="showProfileSummary">eve</a>
        <time datetime="bad"></time>
        <p class="vC" data-vcp="x" data-vcm="0"></p>
        <div class="text">late</div></div></li>
    </ul>
  </li>
</ul>"""

VOTER_LINES = [
    r'usercard <a title=\"ann\"><time datetime=\"2016-01-10T10:00:00+01:00\"> usercard <a title=\"bob\"><time datetime=\"2016-01-10T11:00:00+01:00\">',
    r'usercard <a title=\"cy\"><time datetime=\"2016-01-10T10:00:00+01:00\"><a title=\"dee\"><time datetime=\"2016-01-10T12:00:00+01:00\">',
    r'usercard <a title=\"e\/f\"><time datetime=\"2016-01-10T10:00:00+01:00\">',
    r'usercard <a title=\"e\/f\"><time title=\"tooltip\" datetime=\"2016-01-10T10:00:00+01:00\">',
    r'usercard <a title="gus"><time datetime="2016-01-10T10:00:00+01:00">',
    r'usercard <a title=\"hal\"><time datetime=\"yesterday\">',
]

PAGES = "kind string, url string, post_id bigint, is_on_main boolean, is_up boolean, body string, fetch_seq bigint"


def _pages(spark, rows):
    return spark.createDataFrame(rows, PAGES)


def test_listing_items(spark):
    pages = _pages(spark, [("listing", "http://x/strona/1/", None, True, None, LISTING, 7)])
    rows, rejects = extract.extract_posts(pages, "quarantine")
    got = {r.post_id: r for r in rows.collect()}
    assert sorted(got) == [101, 103]
    a = got[101]
    assert (a.title, a.url, a.description, a.author) == ("Tea & cake", "http://news.example/link/101/tea/", "First part. Second part.", "ann")
    assert a.tags == ["Food", "food"] and a.points == 42 and a.comment_count == 7
    assert a.published_at == dt.datetime(2016, 1, 10, 12, 34, 56) and a.is_on_main and a.fetch_seq == 7
    assert (got[103].points, got[103].author, got[103].comment_count, got[103].tags) == (0, "@bob", 0, [])
    assert got[103].published_at == dt.datetime(2016, 1, 10, 12, 34)
    reasons = sorted(r.reason for r in rejects.collect())
    assert reasons == ["comment icon is missing", "score is empty or too large"]
    items = {r.post_id: r.points for r in extract.drop_adverts(pages).collect()}
    assert items == {101: 42, 103: 0, 105: 0}
    with pytest.raises(Exception):
        extract.extract_posts(pages, "fail")[0].collect()


def test_comment_count_label_takes_first_token(spark):
    pages = _pages(spark, [("listing", "u", None, False, None, LISTING, 1)])
    rows, rejects = extract.extract_posts(pages, "quarantine")
    r104 = [r for r in rejects.collect()]
    assert r104 and all(r.kind == "listing" and r.url == "u" for r in r104)


def test_post_page(spark):
    pages = _pages(spark, [("comments", "http://x/p/", 55, None, None, POST_PAGE, 3)])
    rows, rejects = extract.extract_comments(pages, "quarantine")
    got = {(r.comment_id, r.parent_id): r for r in rows.collect()}
    assert set(got) == {(9001, None), (9002, 9001), (9003, 9001)}
    assert (got[(9001, None)].content, got[(9001, None)].plus_points, got[(9001, None)].minus_points) == ("Nice find", 5, -2)
    assert got[(9001, None)].username == "bob" and got[(9001, None)].comment_index == 0
    assert got[(9002, 9001)].content == "@: agreed" and got[(9002, 9001)].comment_index == 0
    assert got[(9003, 9001)].content == "" and got[(9003, 9001)].comment_index == 2
    assert "Komentarz usunięty przez autora" in got[(9003, 9001)].raw_content
    assert got[(9001, None)].commented_at == dt.datetime(2016, 1, 10, 13, 0)
    # 9004 is both a reply (slot 3) and a thread (index 1); both copies are malformed.
    assert rejects.count() == 2
    flat = {(r.comment_id, r.parent_id, r.comment_index) for r in extract.flatten_threads(pages).collect()}
    assert flat == {(9001, None, 0), (9002, 9001, 0), (9003, 9001, 2), (9004, 9001, 3), (9004, None, 1)}


def test_voter_lists(spark):
    rows = [("voters", f"v{i}", 9, None, True, body, i) for i, body in enumerate(VOTER_LINES)]
    votes, rejects = extract.extract_votes(_pages(spark, rows), "quarantine")
    got = sorted((r.fetch_seq, r.username, r.voted_at.hour) for r in votes.collect())
    assert got == [(0, "ann", 10), (0, "bob", 11), (1, "cy", 12), (3, "tooltip", 10)]
    assert [(r.url, r.reason) for r in rejects.collect()] == [("v5", "vote time is unreadable")]


def test_empty_and_null_pages(spark):
    pages = _pages(spark, [("listing", "a", None, True, None, None, 1), ("comments", "b", 1, None, None, "", 2),
                           ("voters", "c", 1, None, True, "<html>error</html>", 3)])
    for rows, rejects in extract.extract_all(pages, "fail").values():
        assert rows.count() == 0 and rejects.count() == 0


def test_deeply_nested_pages_are_read(spark):
    # Made-up pages whose text lies below thousands of open elements.
    deep, end = "<div>" * 5000, "</div>" * 5000
    page = POST_PAGE.replace("Nice find", f"{deep}Nice find{end}")
    pages = _pages(spark, [("comments", "c", 55, None, None, page, 3), ("listing", "l", None, True, None, deep + LISTING + end, 7)])
    comments = {r.comment_id: r for r in extract.extract_comments(pages, "quarantine")[0].collect()}
    assert comments[9001].content == "Nice find" and comments[9001].raw_content.count("<div>") == 5000
    assert sorted(r.post_id for r in extract.extract_posts(pages, "quarantine")[0].collect()) == [101, 103]


def test_a_task_passes_on_a_few_pages_at_a_time():
    count = 3 * extract.PAGES_AT_ONCE
    columns = {"url": [f"p{i}" for i in range(count)], "fetch_seq": range(count), "post_id": range(count), "is_on_main": [True] * count}
    for run, body in ((extract._comment_pass, POST_PAGE), (extract._listing_pass, LISTING)):
        batch = pa.RecordBatch.from_pydict({**columns, "body": [body] * count})
        pages = [out["url"].unique().to_pylist() for out in run(extract.SELECTORS)(iter([batch]))]
        assert max(map(len, pages)) <= extract.PAGES_AT_ONCE and sum(pages, []) == columns["url"]


def test_workers_get_few_pages_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(jobs, "_pages", lambda spark, _: _pages(spark, [("comments", f"p{i}", i, None, None, POST_PAGE, i) for i in range(900)]).coalesce(1))
    monkeypatch.setattr(extract, "_comment_pass", lambda sel, real=extract._comment_pass: _small_batches(real(sel), PAGES_PER_BATCH))
    before = spark.conf.get(BATCH_CONF)
    cleaned = jobs.clean_comments(spark, "")
    assert cleaned.select("post_id").distinct().count() == 900
    assert spark.conf.get(BATCH_CONF) == before


def _small_batches(read, limit):
    def run(batches):
        for batch in batches:
            if batch.num_rows > limit:
                raise ValueError(f"{batch.num_rows} pages at once")
            yield from read(iter([batch]))

    return run
