"""Tests for the shared streaming infrastructure: sinks, settings, replay and polling."""

from contextlib import ExitStack
from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, raise_error

from tests.comparing import assert_rows_equal
from tests.making import IN_MEMORY_SETTINGS, LandingDirectory, Line, day, make_lines_df
from tillstream.functions import clock
from tillstream.plans import ad_streams, retail
from tillstream.plans.live_reads import live_table_reads_while_running
from tillstream.session import session_conf
from tillstream.sources.result_tables import AppendTable, VersionedTable
from tillstream.sources.views import run_sql
from tillstream.streaming import sinks
from tillstream.streaming.polling import poll_query
from tillstream.streaming.replay import (
    Replay,
    assign_batches_by_span,
    estimate_state_partitions,
)

PROCESSING_TIME_SETTINGS = replace(IN_MEMORY_SETTINGS, interval=clock.SECOND / 10)


@pytest.fixture
def inbox(tmp_path):
    return LandingDirectory(tmp_path / "inbox")


@pytest.mark.parametrize("state_on_disk", [False, True])
def test_crash_between_write_and_checkpoint_commit_does_not_double_count(
    spark, inbox, output, state_on_disk
):
    settings = replace(IN_MEMORY_SETTINGS, state_on_disk=state_on_disk)
    for _ in range(3):
        inbox.put(Line(customer_id=1), Line(customer_id=None))
    counts = inbox.stream(spark).groupBy("customer_id").count()
    table = VersionedTable(spark, output, counts.schema, ["customer_id"])

    def write_then_crash(batch_df, batch_id):
        table.upsert(batch_df, batch_id)
        if batch_id == 1:
            raise OSError("power cut")

    with pytest.raises(StreamingQueryException, match="power cut"):
        sinks.for_each_delivery(
            counts, table, write_then_crash, settings, mode="update"
        ).finish()
    assert_rows_equal(
        sinks.upsert_to_table(
            counts, output, ["customer_id"], settings=settings
        ).finish(),
        [(1, 3), (None, 3)],
    )


def test_sorted_streaming_sql_aggregate_overwrites_table(spark, inbox, output):
    inbox.put(Line(customer_id=1, quantity=5), Line(customer_id=2, quantity=3))
    inbox.put(Line(customer_id=1, quantity=-4))
    sql = "SELECT Customer_ID, sum(QUANTITY) AS units FROM sales GROUP BY 1 ORDER BY units DESC LIMIT 1"
    sinks.overwrite_table(
        run_sql(spark, sql, sales=inbox.stream(spark)),
        output,
        "best_customer",
        IN_MEMORY_SETTINGS,
    ).finish()
    assert_rows_equal(spark.sql("SELECT * FROM best_customer"), [(2, 3)])


def test_processing_time_job_ingests_new_files_until_stopped(spark, inbox, output):
    with sinks.append_to_table(
        inbox.stream(spark), output, "followed", PROCESSING_TIME_SETTINGS
    ) as job:
        for count in (1, 2):
            inbox.put(Line(count))
            job.queries[0].processAllAvailable()
            assert spark.sql("SELECT * FROM followed").count() == count
        poll_results = poll_query(
            spark,
            [job],
            "SELECT count(*) AS lines FROM followed",
            pause=clock.MILLISECOND,
            reads=2,
        )
    assert_rows_equal(poll_results, [(1, True, 2), (2, True, 2)])
    assert not job.is_running


def test_polling_backs_off_in_proportion_to_query_duration(
    spark, inbox, output, monkeypatch
):
    def run_slow_query(sql):
        start_times.append(sum(durations))
        durations.append(10)
        return original_sql(sql)

    start_times = []
    durations = []
    original_sql = spark.sql
    fake_time = SimpleNamespace(
        monotonic=lambda: sum(durations), sleep=durations.append
    )
    monkeypatch.setattr("tillstream.streaming.polling.time", fake_time)
    monkeypatch.setattr(spark, "sql", run_slow_query)
    with sinks.append_to_table(
        inbox.stream(spark), output, settings=PROCESSING_TIME_SETTINGS
    ) as job:
        poll_query(spark, [job], "SELECT 1 AS one", reads=3, rest=2)
    assert start_times == [0, 30, 60]


def test_query_failure_stops_entire_job(spark, inbox, output):
    inbox.put(Line())
    healthy_job = sinks.append_to_table(
        inbox.stream(spark), f"{output}/healthy", settings=PROCESSING_TIME_SETTINGS
    )
    failing_df = inbox.stream(spark).select(
        raise_error("bad row").cast("int").alias("value")
    )
    with pytest.raises(StreamingQueryException, match="bad row"):
        healthy_job.along_with(
            sinks.append_to_folder(failing_df, f"{output}/doomed", IN_MEMORY_SETTINGS)
        ).finish()
    assert not healthy_job.is_running


def test_rejects_existing_table_with_missing_checkpoint(spark, inbox, output):
    AppendTable(spark, output, inbox.schema).append(
        make_lines_df(spark, [Line()]), delivery=0
    )
    with pytest.raises(ValueError, match="not the progress"):
        sinks.append_to_table(inbox.stream(spark), output)


def test_job_leaves_session_conf_unchanged(spark, inbox, output):
    original_conf = spark.conf.getAll
    sinks.append_to_table(
        inbox.stream(spark),
        output,
        settings=replace(IN_MEMORY_SETTINGS, state_on_disk=True),
    ).finish()
    assert spark.conf.getAll == original_conf


def test_overlapping_conf_overrides_restore_original_value(spark):
    key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(key)
    with ExitStack() as first, ExitStack() as second:
        first.enter_context(session_conf(spark, {key: "11"}))
        second.enter_context(session_conf(spark, {key: "12"}))
        first.close()
        assert spark.conf.get(key) == "12"
    assert spark.conf.get(key) == original_value


def test_replay_preserves_boundaries_and_order_of_uneven_batches(spark, output):
    arrival_days = [0] * 30 + [4] + [8, 9] * 5
    lines = make_lines_df(
        spark,
        [
            Line(line_id, day(arrival_day))
            for line_id, arrival_day in enumerate(arrival_days)
        ],
    ).repartition(3)
    replay = Replay(spark).prepare(
        assign_batches_by_span(lines, "file_date", 4 * clock.DAY),
        ["line_id"],
        lines=lines,
    )
    job = sinks.append_to_table(
        replay.stream("lines"), output, settings=replay.settings
    )
    replay.finish(job)
    assert_rows_equal(
        job.table.read_deliveries(),
        [
            (line_id, arrival_day // 4)
            for line_id, arrival_day in enumerate(arrival_days)
        ],
    )
    assert replay.settings.state_on_disk and not job.is_running


def test_replay_batch_size_is_bounded_for_large_input(spark):
    arrivals_df = spark.range(30_000_000).select(
        clock.from_micros(col("id")).alias("arrival")
    )
    batch_sizes = (
        arrivals_df.groupBy(assign_batches_by_span(arrivals_df, "arrival", clock.DAY))
        .count()
        .select("count")
    )
    assert_rows_equal(batch_sizes, [(3_000_000,)] * 10)


def test_state_partitions_scale_with_replay_size(spark, configure):
    configure({"spark.sql.shuffle.partitions": "5000"})
    assert (
        estimate_state_partitions(spark, 1000) == spark.sparkContext.defaultParallelism
    )
    assert estimate_state_partitions(spark, 10**12) == 5000


def test_concurrent_reads_see_only_complete_batches(spark, inbox, output):
    for _ in range(8):
        inbox.put(*[Line(customer_id=customer_id) for customer_id in range(50)])
    append_job = sinks.append_to_table(
        inbox.stream(spark).repartition(3),
        f"{output}/lines",
        "lines",
        IN_MEMORY_SETTINGS,
    )
    counts = inbox.stream(spark).groupBy("customer_id").count()
    upsert_job = sinks.upsert_to_table(
        counts, f"{output}/counts", ["customer_id"], "counts", IN_MEMORY_SETTINGS
    )
    sql = "SELECT (SELECT count(*) FROM lines) AS lines, count(*) AS keys, count(DISTINCT count) AS states FROM counts"
    reads = poll_query(
        spark, [append_job, upsert_job], sql, pause=clock.MILLISECOND
    ).collect()
    assert all(
        read.lines % 50 == 0 and (read.keys, read.states) in ((0, 0), (50, 1))
        for read in reads
    )
    assert any(0 < read.lines < 400 for read in reads)


def test_live_table_row_counts_are_monotonic_and_reach_final_count(spark, small_dir):
    reads = (
        live_table_reads_while_running(spark, small_dir).orderBy("read_no").collect()
    )
    final_counts = {
        "purchase_stream": retail.spend_per_customer_hour(spark, small_dir).count(),
        "ad_attribution": ad_streams.ad_attribution_stream(spark, small_dir).count(),
    }
    for table_name, expected in final_counts.items():
        counts = [read.row_count for read in reads if read.table_name == table_name]
        assert counts == sorted(counts) and counts[-1] == expected
    assert reads[0].while_running and not reads[-1].while_running
