import datetime as dt

from linkrec import schemas
from linkrec.operators import tables
from linkrec.sources.store import KeyedTable

T12, T11 = dt.datetime(2016, 1, 1, 12), dt.datetime(2016, 1, 1, 11)


def _votes(spark, rows):
    return spark.createDataFrame(rows, schemas.VOTE_LOG)


def test_last_write_wins_not_latest_event(spark):
    stored = _votes(spark, [(1, "ann", True, T12, 1), (1, "bob", True, T12, 1)])
    incoming = _votes(spark, [(1, "ann", False, T11, 2)])
    merged = {(r.username): r for r in tables.upsert_votes(tables.current_votes(stored), incoming).collect()}
    assert merged["ann"].is_up is False and merged["ann"].voted_at == T11 and merged["bob"].is_up is True
    twice = tables.upsert_votes(tables.upsert_votes(tables.current_votes(stored), incoming), incoming)
    assert sorted(twice.collect()) == sorted(tables.upsert_votes(tables.current_votes(stored), incoming).collect())


def test_ties_on_fetch_seq_go_to_greater_payload(spark):
    rows = [(1, "ann", False, T12, 5), (1, "ann", True, None, 5), (1, "Ann", False, None, 5), (1, "ann", True, T11, 5)]
    got = {r.username: r for r in tables.scan_votes(_votes(spark, rows)).collect()}
    assert got["ann"].is_up is True and got["ann"].voted_at == T11
    assert got["Ann"].is_up is False


def test_post_tags_normalised_on_scan_only(spark):
    row = (1, "t", None, "a", ["b", "", "a", "b", "A"], "u", 3, 0, None, False, 1)
    log = spark.createDataFrame([row], schemas.POST_LOG)
    assert tables.scan_posts(log).first().tags == ["A", "a", "b"]
    assert tables.reduce_log(log, "posts").first().tags == ["b", "", "a", "b", "A"]


def test_comment_reply_keeps_parent(spark):
    base = (1, 7, "u", "c", "c", 1, 0, T12)
    rows = [base + (3, None, 9), base + (0, 5, 9)]
    got = tables.scan_comments(spark.createDataFrame(rows, schemas.COMMENT_LOG)).collect()
    assert len(got) == 1 and got[0].parent_id == 5


def test_store_replay_and_compaction(spark, workdir):
    table = KeyedTable(spark, workdir + "/votes", "votes")
    assert table.ensure() is True and table.ensure() is False
    batch1 = _votes(spark, [(1, "ann", True, T12, 1), (2, "bob", True, T12, 1)])
    batch2 = _votes(spark, [(1, "ann", False, T11, 2)])
    table.merge(batch2, "b2")
    table.merge(batch1, "b1")
    table.merge(batch2, "b2")
    expected = sorted(tables.scan_votes(batch1.unionByName(batch2)).collect())
    assert sorted(table.scan().collect()) == expected
    table.compact()
    assert table.rows().count() == 2
    assert sorted(table.scan().collect()) == expected


def test_first_merge_is_written_once(spark, workdir, monkeypatch):
    copies = []
    write_aside = KeyedTable._write_aside
    monkeypatch.setattr(KeyedTable, "_write_aside", lambda self, rows, path: copies.append(path) or write_aside(self, rows, path))
    table = KeyedTable(spark, workdir + "/votes", "votes")
    batch = _votes(spark, [(1, "ann", True, T12, 1), (1, "ann", False, T11, 2), (5 << 20, "bob", True, T12, 1)])
    table.merge(batch, "first")
    assert not copies and sorted(table.scan().collect()) == sorted(tables.scan_votes(batch).collect())
    spark.sql(f"ALTER TABLE {table.name} DROP PARTITION (post_range = 0)")  # as if the merge had stopped half-way
    table.merge(batch, "first")
    assert len(copies) == 1 and sorted(table.scan().collect()) == sorted(tables.scan_votes(batch).collect())


def test_a_merge_carries_old_writes_of_changed_rows_only(spark):
    stored = _votes(spark, [(1, "ann", True, T11, 1), (1, "bob", True, T11, 1)])
    writes = _votes(spark, [(1, "ann", False, T11, 2), (1, "bob", True, T11, 2)])
    merged = tables.merged_with_history(stored, writes, "votes", history=True)
    assert merged.columns == [*schemas.VOTE_LOG.fieldNames(), "before", "is_change"]
    found = {r.username: (r.is_up, r.fetch_seq, r.is_change, r.before and r.before.is_up) for r in merged.collect()}
    assert found == {"ann": (False, 2, True, True), "bob": (True, 2, False, None)}
