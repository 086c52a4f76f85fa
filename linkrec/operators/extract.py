"""Extractors: landed pages to typed posts, comments and votes, plus rejects.

Listing and post pages are HTML, so one pass per page runs in Python on the
executors (``mapInArrow``) and emits raw strings only; casting, date
parsing, tag cleaning and every validity rule run natively afterwards.
Voter lists are matched with regular expressions entirely in Spark.

Each extractor returns ``(rows, rejects)``.  A reject is an item the
extractor cannot read, with the page URL, ``fetch_seq`` and a reason.  With
``on_error='fail'`` the job instead fails at the first such item.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrec.functions import java_trim, local_timestamp, strict_int, strict_long, strip_one
from linkrec.operators import markup
from linkrec.operators.tables import normalize_tag_array
from linkrec.session import ship_package

# Text the site puts in place of a comment its author deleted.
DELETION_NOTICE = "Komentarz usunięty przez autora"
# A voter entry: an escaped title attribute followed later on the same line
# by an escaped datetime attribute; the greedy gap takes the last datetime.
VOTER_PATTERN = r'title=\\"([^\\]*)\\".*datetime=\\"([^\\]*)\\"'
VOTER_SPLIT = "usercard"
# Pages that a task holds as Python objects at a time.
PAGES_AT_ONCE = 16


@dataclass(frozen=True)
class Selectors:
    """Where each field sits in the site's markup."""

    items: str = "ul#itemsStream li.iC"
    item_id: str = ".article.dC"
    title_link: str = ".m-reset-margin h2 a"
    description: str = "div.description p"
    score: str = ".diggbox a span"
    time: str = "time"
    tag: str = "a.tag"
    comment_icon: str = "i.fa-comments-o"
    author: str = ".fix-tagline a"
    threads: str = "ul#itemsStream.comments-stream li.iC"
    replies: str = "ul.sub li"
    comment_text: str = "div.text"
    comment_removed: tuple = ("cite", ".votersContainer", ".showProfileSummary", ".media-content")
    profile: str = ".showProfileSummary"
    comment_points: str = "p.vC"


SELECTORS = Selectors()

REJECT_COLUMNS = ("kind", "url", "fetch_seq", "reason")


def _reason(*checks: tuple[Column, str]) -> Column:
    """The message of the first failing check, else NULL."""
    expr = F.lit(None).cast("string")
    for cond, message in reversed(checks):
        text = message if isinstance(message, Column) else F.lit(message)
        expr = F.when(cond, text).otherwise(expr)
    return expr


def split_typed(typed: DataFrame, kind: str, on_error: str) -> tuple[DataFrame, DataFrame]:
    """Rows and rejects of an extractor's typed output (see ``typed_items``)."""
    return _split(typed, _REJECT_KIND[kind], on_error, _row_columns(kind))


def typed_items(pages: DataFrame, kind: str, sel: Selectors = SELECTORS) -> DataFrame:
    """An extractor's output before splitting: every item with a ``reason`` (NULL when readable).

    Jobs that need both rows and rejects can write this once and split the
    written copy, so each page is parsed once.
    """
    if kind == "posts":
        typed = _typed_listing(listing_items(pages, sel)).withColumn("url_item", F.col("href"))
        return typed.withColumn("description", java_trim(F.col("description")))
    if kind == "comments":
        return _typed_comments(comment_occurrences(pages, sel))
    if kind == "votes":
        return _typed_votes(pages)
    raise ValueError(f"unknown kind {kind!r}")


def _split(typed: DataFrame, kind: str, on_error: str, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    if on_error not in ("fail", "quarantine"):
        raise ValueError("on_error must be 'fail' or 'quarantine'")
    if on_error == "fail":
        typed = typed.withColumn(
            "reason",
            F.when(
                F.col("reason").isNotNull(),
                F.raise_error(F.concat(F.lit(f"malformed {kind} item on "), F.col("url"), F.lit(": "), F.col("reason"))),
            ),
        )
    rows = typed.filter(F.col("reason").isNull()).select(*columns)
    rejects = typed.filter(F.col("reason").isNotNull()).select(F.lit(kind).alias("kind"), "url", "fetch_seq", "reason")
    return rows, rejects


def _few_pages(batches):
    """The columns of a few pages at a time: what a task holds does not grow with the batches Spark sends."""
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            yield batch.slice(start, PAGES_AT_ONCE).to_pydict()


# -- listing pages ------------------------------------------------------------------

_LISTING_RAW = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("fetch_seq", T.LongType()),
        T.StructField("is_on_main", T.BooleanType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("id_raw", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("href", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("score_raw", T.StringType()),
        T.StructField("time_raw", T.StringType()),
        T.StructField("labels", T.ArrayType(T.StringType())),
        T.StructField("comment_label", T.StringType()),
        T.StructField("author_raw", T.StringType()),
    ]
)


def _listing_items(body: str, sel: Selectors):
    doc = markup.parse(body)
    for position, item in enumerate(markup.select(doc, sel.items)):
        link = markup.select(item, sel.title_link)
        score = markup.select_first(item, sel.score)
        icon = markup.select_first(item, sel.comment_icon)
        author = markup.select_first(item, sel.author)
        yield {
            "position": position,
            "id_raw": markup.first_attr(markup.select(item, sel.item_id), "data-id"),
            "title": markup.first_attr(link, "title"),
            "href": markup.first_attr(link, "href"),
            "description": markup.joined_text(markup.select(item, sel.description)),
            "score_raw": score.text() if score is not None else None,
            "time_raw": markup.first_attr(markup.select(item, sel.time), "datetime"),
            "labels": [t.text() for t in markup.select(item, sel.tag)],
            "comment_label": icon.parent.text() if icon is not None and icon.parent is not None else None,
            "author_raw": author.text() if author is not None else None,
        }


def _listing_pass(sel: Selectors):
    names = _LISTING_RAW.fieldNames()

    def run(batches):
        for cols in _few_pages(batches):
            out = {n: [] for n in names}
            for url, seq, on_main, body in zip(cols["url"], cols["fetch_seq"], cols["is_on_main"], cols["body"]):
                if not body:
                    continue
                for item in _listing_items(body, sel):
                    item.update(url=url, fetch_seq=seq, is_on_main=on_main)
                    for n in names:
                        out[n].append(item[n])
            yield pa.RecordBatch.from_pydict(out, schema=_arrow_schema(_LISTING_RAW))

    return run


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    mapping = {
        T.StringType: pa.string(),
        T.LongType: pa.int64(),
        T.IntegerType: pa.int32(),
        T.BooleanType: pa.bool_(),
    }

    def conv(dt):
        if isinstance(dt, T.ArrayType):
            return pa.list_(conv(dt.elementType))
        return mapping[type(dt)]

    return pa.schema([pa.field(f.name, conv(f.dataType)) for f in schema.fields])


def listing_items(pages: DataFrame, sel: Selectors = SELECTORS) -> DataFrame:
    """Raw strings of every ``li.iC`` item of the listing pages, in page order."""
    ship_package(pages.sparkSession)
    src = pages.filter(F.col("kind") == "listing").select("url", "fetch_seq", "is_on_main", "body")
    return src.mapInArrow(_listing_pass(sel), _LISTING_RAW)


def _typed_listing(items: DataFrame) -> DataFrame:
    score = F.col("score_raw")
    digits = score.rlike(r"^[0-9]*$")
    post_id = strict_int(F.col("id_raw"))
    points = F.when(digits, strict_int(score)).otherwise(F.lit(0))
    published = local_timestamp(F.col("time_raw"))
    token = F.substring_index(F.col("comment_label"), " ", 1)
    kept = items.filter((F.col("id_raw") != "") & ~(score.isNotNull() & (score == "+")))
    return kept.select(
        "*",
        post_id.cast("long").alias("post_id"),
        points.alias("points"),
        published.alias("published_at"),
        F.coalesce(strict_int(token), F.lit(0)).alias("comment_count"),
        strip_one(java_trim(F.col("author_raw")), "@").alias("author"),
        normalize_tag_array(
            F.transform(F.filter("labels", lambda t: t.startswith("#")), lambda t: F.substring(t, 2, 1 << 30))
        ).alias("tags"),
        _reason(
            (post_id.isNull(), "post id is not an integer"),
            (score.isNull(), "score is missing"),
            (digits & strict_int(score).isNull(), "score is empty or too large"),
            (published.isNull(), "publication time is unreadable"),
            (F.col("comment_label").isNull(), "comment icon is missing"),
            (F.col("author_raw").isNull(), "author is missing"),
        ).alias("reason"),
    )


POST_ROW = [
    "post_id",
    "title",
    "description",
    "author",
    "tags",
    "url",
    "points",
    "comment_count",
    "published_at",
    "is_on_main",
    "fetch_seq",
]


def extract_posts(pages: DataFrame, on_error: str = "fail", sel: Selectors = SELECTORS) -> tuple[DataFrame, DataFrame]:
    """Listing pages to one post row per listed item (repeats kept) and rejects.

    Items without an id and adverts (score exactly ``+``) are skipped, not
    rejected.  ``url`` of a post row is the item's link; ``fetch_seq`` and
    ``is_on_main`` come from the page.
    """
    return split_typed(typed_items(pages, "posts", sel), "posts", on_error)


def drop_adverts(pages: DataFrame, sel: Selectors = SELECTORS) -> DataFrame:
    """Kept listing items with their points: ``url, fetch_seq, position, post_id, points``."""
    typed = _typed_listing(listing_items(pages, sel))
    ok = typed.filter(F.col("post_id").isNotNull() & F.col("score_raw").isNotNull() & F.col("points").isNotNull())
    return ok.select("url", "fetch_seq", "position", "post_id", "points")


def normalize_tags(pages: DataFrame, sel: Selectors = SELECTORS) -> DataFrame:
    """Clean tag sets of kept listing items: ``url, fetch_seq, position, post_id, tags``."""
    typed = _typed_listing(listing_items(pages, sel))
    ok = typed.filter(F.col("post_id").isNotNull() & F.col("score_raw").isNotNull() & F.col("points").isNotNull())
    return ok.select("url", "fetch_seq", "position", "post_id", "tags")


# -- post pages ---------------------------------------------------------------------

_COMMENT_RAW = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("fetch_seq", T.LongType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("comment_index", T.IntegerType()),
        T.StructField("parent_raw", T.StringType()),
        T.StructField("id_raw", T.StringType()),
        T.StructField("username_raw", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("raw_content", T.StringType()),
        T.StructField("vcp_raw", T.StringType()),
        T.StructField("vcm_raw", T.StringType()),
        T.StructField("time_raw", T.StringType()),
        T.StructField("problem", T.StringType()),
    ]
)


def _comment_fields(div, sel: Selectors) -> dict:
    """Clean one comment ``div`` in place and read its raw fields."""
    text_div = markup.select_first(div, sel.comment_text)
    if text_div is None:
        return {"problem": "comment text is missing", "id_raw": div.attrs.get("data-id", "")}
    for removed in sel.comment_removed:
        for node in markup.select(text_div, removed):
            node.remove()
    author = markup.select_first(div, sel.profile)
    points = markup.select(div, sel.comment_points)
    return {
        "id_raw": div.attrs.get("data-id", ""),
        "username_raw": author.text() if author is not None else None,
        "text": text_div.text(),
        "raw_content": text_div.inner_html(),
        "vcp_raw": markup.first_attr(points, "data-vcp"),
        "vcm_raw": markup.first_attr(points, "data-vcm"),
        "time_raw": markup.first_attr(markup.select(div, sel.time), "datetime"),
        "problem": None,
    }


def _page_comments(body: str, sel: Selectors):
    """Every comment occurrence of a post page: threads, then each thread's replies."""
    doc = markup.parse(body)
    for index, thread in enumerate(markup.select(doc, sel.threads)):
        div = markup.select_first(thread, "div")
        if div is None:
            yield {"comment_index": index, "parent_raw": None, "id_raw": "", "problem": "thread has no comment"}
            continue
        head = _comment_fields(div, sel)
        head.update(comment_index=index, parent_raw=None)
        yield head
        for slot, reply in enumerate(markup.select(thread, sel.replies)):
            rdiv = markup.select_first(reply, "div")
            if rdiv is None:
                continue
            row = _comment_fields(rdiv, sel)
            row.update(comment_index=slot, parent_raw=head["id_raw"])
            yield row


def _comment_pass(sel: Selectors):
    names = _COMMENT_RAW.fieldNames()

    def run(batches):
        for cols in _few_pages(batches):
            out = {n: [] for n in names}
            for url, seq, post_id, body in zip(cols["url"], cols["fetch_seq"], cols["post_id"], cols["body"]):
                if not body:
                    continue
                for row in _page_comments(body, sel):
                    row.update(url=url, fetch_seq=seq, post_id=post_id)
                    for n in names:
                        out[n].append(row.get(n))
            yield pa.RecordBatch.from_pydict(out, schema=_arrow_schema(_COMMENT_RAW))

    return run


def comment_occurrences(pages: DataFrame, sel: Selectors = SELECTORS) -> DataFrame:
    """Raw strings of every comment occurrence on the post pages."""
    ship_package(pages.sparkSession)
    src = pages.filter(F.col("kind") == "comments").select("url", "fetch_seq", "post_id", "body")
    return src.mapInArrow(_comment_pass(sel), _COMMENT_RAW)


COMMENT_ROW = [
    "post_id",
    "comment_id",
    "username",
    "content",
    "raw_content",
    "plus_points",
    "minus_points",
    "commented_at",
    "comment_index",
    "parent_id",
    "fetch_seq",
]


def _typed_comments(occ: DataFrame) -> DataFrame:
    comment_id = strict_long(F.col("id_raw"))
    parent_id = strict_long(F.col("parent_raw"))
    plus = strict_int(strip_one(F.col("vcp_raw"), "+"))
    minus = strict_int(F.col("vcm_raw"))
    when = local_timestamp(F.col("time_raw"))
    return occ.select(
        "*",
        comment_id.alias("comment_id"),
        parent_id.alias("parent_id"),
        java_trim(F.col("username_raw")).alias("username"),
        clean_text(F.col("text")).alias("content"),
        plus.alias("plus_points"),
        minus.alias("minus_points"),
        when.alias("commented_at"),
        _reason(
            (F.col("problem").isNotNull(), F.col("problem")),
            (comment_id.isNull(), "comment id is not an integer"),
            (F.col("parent_raw").isNotNull() & parent_id.isNull(), "thread comment id is not an integer"),
            (F.col("username_raw").isNull(), "author is missing"),
            (plus.isNull(), "plus points are not an integer"),
            (minus.isNull(), "minus points are not an integer"),
            (when.isNull(), "comment time is unreadable"),
        ).alias("reason"),
    )


def clean_text(text: Column) -> Column:
    """Remove every deletion notice from a comment's text and trim it."""
    return java_trim(F.replace(text, F.lit(DELETION_NOTICE), F.lit("")))


def extract_comments(pages: DataFrame, on_error: str = "fail", sel: Selectors = SELECTORS) -> tuple[DataFrame, DataFrame]:
    """Post pages to one comment row per occurrence, and rejects."""
    return split_typed(typed_items(pages, "comments", sel), "comments", on_error)


def flatten_threads(pages: DataFrame, sel: Selectors = SELECTORS) -> DataFrame:
    """Every comment occurrence with its parent and position among siblings."""
    occ = comment_occurrences(pages, sel).filter(F.col("problem").isNull() | (F.col("id_raw") != ""))
    return occ.select(
        "post_id",
        strict_long(F.col("id_raw")).alias("comment_id"),
        strict_long(F.col("parent_raw")).alias("parent_id"),
        "comment_index",
        "fetch_seq",
    )


def clean_comments(pages: DataFrame, sel: Selectors = SELECTORS) -> DataFrame:
    """Each comment occurrence's cleaned text: ``post_id, comment_id, fetch_seq, content``."""
    occ = comment_occurrences(pages, sel).filter(F.col("problem").isNull())
    return occ.select(
        "post_id", strict_long(F.col("id_raw")).alias("comment_id"), "fetch_seq", clean_text(F.col("text")).alias("content")
    )


# -- voter lists --------------------------------------------------------------------


def voter_matches(pages: DataFrame) -> DataFrame:
    """Every voter entry of the voter lists, natively: split, then two regex passes."""
    src = pages.filter((F.col("kind") == "voters") & F.col("body").isNotNull())
    pieces = src.select("url", "fetch_seq", "post_id", "is_up", F.explode(F.split("body", VOTER_SPLIT)).alias("piece"))
    names = F.regexp_extract_all("piece", F.lit(VOTER_PATTERN), 1)
    times = F.regexp_extract_all("piece", F.lit(VOTER_PATTERN), 2)
    matched = pieces.select(
        "url", "fetch_seq", "post_id", "is_up", F.arrays_zip(names.alias("username"), times.alias("time_raw")).alias("m")
    ).filter(F.size("m") > 0)
    return matched.select("url", "fetch_seq", "post_id", "is_up", F.inline("m"))


def extract_votes(pages: DataFrame, on_error: str = "fail") -> tuple[DataFrame, DataFrame]:
    """Voter lists to one vote row per listed voter (repeats kept), and rejects."""
    return split_typed(typed_items(pages, "votes"), "votes", on_error)


def _typed_votes(pages: DataFrame) -> DataFrame:
    typed = voter_matches(pages).select("*", local_timestamp(F.col("time_raw")).alias("voted_at"))
    return typed.withColumn("reason", _reason((F.col("voted_at").isNull(), "vote time is unreadable")))


_REJECT_KIND = {"posts": "listing", "comments": "comments", "votes": "voters"}
VOTE_ROW = ["post_id", "username", "is_up", "voted_at", "fetch_seq"]


def _row_columns(kind: str) -> list:
    if kind == "posts":
        # A post row's url is the item's link; the page url stays with rejects.
        return [F.col("url_item").alias("url") if c == "url" else F.col(c) for c in POST_ROW]
    return list(COMMENT_ROW if kind == "comments" else VOTE_ROW)

# -- all three ------------------------------------------------------------------------


def extract_all(pages: DataFrame, on_error: str = "quarantine") -> dict[str, tuple[DataFrame, DataFrame]]:
    return {
        "posts": extract_posts(pages, on_error),
        "comments": extract_comments(pages, on_error),
        "votes": extract_votes(pages, on_error),
    }


def quarantine(pages: DataFrame) -> DataFrame:
    """Rejects of the three extractors over attached pages."""
    parts = [pair[1] for pair in extract_all(pages, "quarantine").values()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
