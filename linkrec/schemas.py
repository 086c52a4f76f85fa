"""Fixed schemas of every stored and derived table.

Tables are read with these schemas, never inferred, so a file with a
drifted schema fails loudly at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _I, _B = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


POST_COLUMNS = (
    ("post_id", _L),
    ("title", _S),
    ("description", _S),
    ("author", _S),
    ("tags", T.ArrayType(_S, True)),
    ("url", _S),
    ("points", _I),
    ("comment_count", _I),
    ("published_at", _TS),
    ("is_on_main", _B),
)
COMMENT_COLUMNS = (
    ("post_id", _L),
    ("comment_id", _L),
    ("username", _S),
    ("content", _S),
    ("raw_content", _S),
    ("plus_points", _I),
    ("minus_points", _I),
    ("commented_at", _TS),
    ("comment_index", _I),
    ("parent_id", _L),
)
VOTE_COLUMNS = (
    ("post_id", _L),
    ("username", _S),
    ("is_up", _B),
    ("voted_at", _TS),
)
FETCH_SEQ = ("fetch_seq", _L)

# Stored tables are append logs: every row carries the write order.
POST_LOG = _schema(*POST_COLUMNS, FETCH_SEQ)
COMMENT_LOG = _schema(*COMMENT_COLUMNS, FETCH_SEQ)
VOTE_LOG = _schema(*VOTE_COLUMNS, FETCH_SEQ)

POSTS = _schema(*POST_COLUMNS)
COMMENTS = _schema(*COMMENT_COLUMNS)
VOTES = _schema(*VOTE_COLUMNS)

RESPONSES = _schema(("url", _S), ("body", _S), FETCH_SEQ, ("fetched_at", _TS))
REQUESTS = _schema(
    ("kind", _S), ("url", _S), ("post_id", _L), ("is_on_main", _B), ("is_up", _B)
)
REJECTS = _schema(("kind", _S), ("url", _S), FETCH_SEQ, ("reason", _S))

MODEL_USERS = _schema(("username", _S), ("user_id", _L))
FACTORS = _schema(("id", _L), ("features", T.ArrayType(T.FloatType(), True)))

# Key columns of each stored table and the order in which payload columns
# break ties between writes that carry the same fetch_seq.
POST_KEY = ("post_id",)
POST_TIE_ORDER = (
    "is_on_main",
    "title",
    "description",
    "author",
    "tags",
    "url",
    "points",
    "comment_count",
    "published_at",
)
COMMENT_KEY = ("post_id", "comment_id")
COMMENT_TIE_ORDER = (
    "parent_id",
    "username",
    "content",
    "raw_content",
    "plus_points",
    "minus_points",
    "commented_at",
    "comment_index",
)
VOTE_KEY = ("post_id", "username")
VOTE_TIE_ORDER = ("is_up", "voted_at")

LOG_SCHEMAS = {"posts": POST_LOG, "comments": COMMENT_LOG, "votes": VOTE_LOG}
