"""Render current posts as listing markup with Spark, extract them again, compare.

A mistake shared by the renderer and the extractor cannot show here; the
hand-written pages in test_extract cover that.
"""

import os

from pyspark.sql import functions as F

from linkrec.operators import extract, tables
from linkrec.sources.read import read_table


def _esc(c):
    for a, b in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")):
        c = F.replace(c, F.lit(a), F.lit(b))
    return c


def test_listing_round_trip(spark, data_root):
    posts = tables.scan_posts(read_table(spark, os.path.join(data_root, "sf0.001"), "post_log")).filter(
        F.col("published_at").isNotNull() & F.col("points").isNotNull() & (F.col("points") >= 0)
    )
    tag_links = F.array_join(F.transform("tags", lambda t: F.concat(F.lit('<a class="tag">#'), _esc(t), F.lit("</a>"))), " ")
    item = F.concat(
        F.lit('<li class="iC"><div class="article dC" data-id="'), F.col("post_id").cast("string"), F.lit('">'),
        F.lit('<div class="diggbox"><a><span>'), F.col("points").cast("string"), F.lit("</span></a></div>"),
        F.lit('<div class="m-reset-margin"><h2><a href="'), _esc(F.col("url")), F.lit('" title="'), _esc(F.col("title")),
        F.lit('">x</a></h2></div><div class="fix-tagline"><a>@'), _esc(F.col("author")), F.lit("</a> "), tag_links,
        F.lit('</div><div class="description"><p>'), _esc(F.coalesce(F.col("description"), F.lit(""))), F.lit("</p></div>"),
        F.lit('<a><i class="fa-comments-o"></i> '), F.col("comment_count").cast("string"), F.lit(" komentarzy</a>"),
        F.lit('<time datetime="'), F.date_format("published_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit('+01:00"></time>'),
        F.lit("</div></li>"),
    )
    pages = (
        posts.select((F.col("post_id") % 7).alias("page"), item.alias("item"), "is_on_main")
        .groupBy("page", "is_on_main")
        .agg(F.concat(F.lit('<ul id="itemsStream">'), F.array_join(F.collect_list("item"), "\n"), F.lit("</ul>")).alias("body"))
        .select(F.lit("listing").alias("kind"), F.concat(F.lit("p"), F.col("page").cast("string")).alias("url"),
                F.lit(None).cast("long").alias("post_id"), "is_on_main", F.lit(None).cast("boolean").alias("is_up"),
                "body", F.lit(1).cast("long").alias("fetch_seq"))
    )
    rows, rejects = extract.extract_posts(pages, "quarantine")
    assert rejects.count() == 0
    collapse = lambda c: F.trim(F.regexp_replace(c, r"[ \t\n\r\f]+", " "))
    want = posts.select(
        "post_id", "title", collapse(F.coalesce(F.col("description"), F.lit(""))).alias("description"),
        collapse(F.col("author")).alias("author"), "tags", "url", "points", "comment_count", "published_at", "is_on_main",
    )
    got = rows.select(*want.columns)
    assert want.exceptAll(got).count() == 0 and got.exceptAll(want).count() == 0
