import os

import pytest
from pyspark.sql import functions as F


from linkrec.functions.columns import local_timestamp, truncated_hour
from linkrec.operators import tables
from linkrec.sources.read import read_table
from linkrec.sources.store import KeyedTable, Store
from linkrec.streaming import ingest


def _split_log(spark, data_root, name, target, files=4, seed=7):
    log = read_table(spark, os.path.join(data_root, "odd"), name)
    # Random file assignment puts late, replayed and re-seen writes in any file.
    log.withColumn("f", (F.rand(seed) * files).cast("int")).repartition(files, "f").drop("f").write.parquet(target)
    return log


def test_vote_stream_equals_batch_in_any_order(spark, data_root, workdir):
    source = os.path.join(workdir, "landed")
    log = _split_log(spark, data_root, "vote_log", source)
    expected = sorted(tables.scan_votes(log).collect())
    for run, max_files in (("a", 1), ("b", 3)):
        table = KeyedTable(spark, os.path.join(workdir, f"votes-{run}"), "votes")
        got = ingest.stream_log_upsert(
            spark, source, "votes", table, os.path.join(workdir, f"cp-{run}"), max_files=max_files, compact_every=2
        )
        assert sorted(got.collect()) == expected


def test_post_stream_restart_reads_nothing_twice(spark, data_root, workdir):
    source = os.path.join(workdir, "landed")
    log = _split_log(spark, data_root, "post_log", source)
    table = KeyedTable(spark, os.path.join(workdir, "posts"), "posts")
    checkpoint = os.path.join(workdir, "cp")
    ingest.stream_log_upsert(spark, source, "posts", table, checkpoint, max_files=1)
    rows_after_first = table.rows().count()
    again = ingest.stream_log_upsert(spark, source, "posts", table, checkpoint, max_files=1)
    assert table.rows().count() == rows_after_first
    assert sorted(again.collect()) == sorted(tables.scan_posts(log).collect())


VOTE = "post_id bigint, username string, is_up boolean, voted_at timestamp_ntz, fetch_seq bigint"


def test_streams_with_their_own_checkpoints_keep_each_others_rows(spark, workdir):
    table = KeyedTable(spark, os.path.join(workdir, "votes"), "votes")
    for name in ("ann", "bob"):
        source = os.path.join(workdir, f"landed-{name}")
        spark.createDataFrame([(1, name, True, None, 1)], VOTE).write.parquet(source)
        ingest.stream_log_upsert(spark, source, "votes", table, os.path.join(workdir, f"cp-{name}"))
    assert sorted(r.username for r in table.scan().collect()) == ["ann", "bob"]


def test_a_table_with_other_columns_is_an_error(spark, workdir):
    table = KeyedTable(spark, os.path.join(workdir, "votes"), "votes")
    spark.createDataFrame([(1, "ann", 0)], "post_id bigint, username string, post_range int").write.partitionBy("post_range").parquet(table.root)
    with pytest.raises(ValueError, match="does not hold votes"):
        table.ensure()


def test_a_round_does_not_depend_on_how_pages_are_batched(spark, data_root, workdir):
    pages = read_table(spark, os.path.join(data_root, "odd"), "responses")
    found = []
    for run, (files, order) in enumerate(((1, "fetch_seq"), (4, "fetch_seq"), (3, "url"))):
        source = os.path.join(workdir, f"pages-{run}")
        pages.repartitionByRange(files, order).write.parquet(source)
        store = Store(spark, os.path.join(workdir, f"store-{run}"))
        ingest.run_round(store, source, os.path.join(workdir, f"cp-{run}"), max_files=1)
        found.append([store.table(kind).scan().count() for kind in ("posts", "comments", "votes")] + [ingest.held(store).count()])
    assert found[0][1] > 0 and found[0] == found[1] == found[2]


@pytest.mark.parametrize("zone", ["UTC", "Europe/Warsaw", "America/New_York"])
def test_wall_clock_times_ignore_the_session_time_zone(spark, workdir, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        texts = ["2016-03-27T02:30", "2016-03-13T02:30:15+01:00", "2016-03-27T02:59:59.5Z", "nonsense"]
        times = spark.createDataFrame([(t,) for t in texts], "t string").select(local_timestamp(F.col("t")).alias("t"))
        assert [r.t and r.t.isoformat() for r in times.collect()] == [
            "2016-03-27T02:30:00", "2016-03-13T02:30:15", "2016-03-27T02:59:59.500000", None
        ]
        hours = times.where("t is not null").select(truncated_hour(F.col("t")).alias("h")).distinct()
        assert sorted(r.h.isoformat() for r in hours.collect()) == ["2016-03-13T02:00:00", "2016-03-27T02:00:00"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
