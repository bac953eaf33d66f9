"""Tests for the ad jobs: output timing, state store contents, restarts and idempotency."""

from collections import Counter
from dataclasses import replace
from datetime import datetime
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import assert_rows_equal
from tests.making import (
    IN_MEMORY_SETTINGS,
    LandingDirectory,
    time_at,
    make_click,
    make_df,
    make_impression,
    write_parquet,
)
from tillstream.ads import attribution, feeds, live_attribution, live_feeds
from tillstream.ads.calibration import calibrate_allowed_lateness
from tillstream.ads.feeds import CLICKS, IMPRESSIONS, AllowedLateness
from tillstream.ads.late_merge import AttributionTable
from tillstream.functions import clock
from tillstream.operators.salting import Salts
from tillstream.plans import ad_streams, ads
from tillstream.sources.file_streams import read_parquet_stream
from tillstream.sources.schemas import EVENTS
from tillstream.sources.tables import read_ad_feeds
from tillstream.streaming import sinks
from tillstream.streaming.replay import Replay
from tillstream.streaming.sinks import append_to_table


@pytest.fixture
def shown(tmp_path):
    return LandingDirectory(tmp_path / "impressions", IMPRESSIONS.schema)


@pytest.fixture
def clicked(tmp_path):
    return LandingDirectory(tmp_path / "clicks", CLICKS.schema)


def attributed_row(ad_id, impression_seconds, click_seconds):
    return (
        ad_id,
        time_at(seconds=impression_seconds),
        ad_id,
        time_at(seconds=click_seconds),
    )


def unclicked_row(ad_id, impression_seconds):
    return ad_id, time_at(seconds=impression_seconds), None, None


def count_state_rows(job):
    return job.queries[0].lastProgress.stateOperators[0].numRowsTotal


def test_unclicked_impression_is_emitted_only_after_watermark_passes_click_window(
    spark, shown, clicked, output
):
    # The click feed is the slower one and sets the global watermark at second 280.
    shown.put(
        make_impression(1, 0),
        make_impression(2, 219.999),
        make_impression(3, 220),
        make_impression(4, 500),
    )
    clicked.put(make_click(1, 60), make_click(1, 60.001), make_click(9, 300))
    job = live_attribution.start_attribution_job(
        spark, shown.path, clicked.path, output, settings=IN_MEMORY_SETTINGS
    )
    assert_rows_equal(
        job.finish(), [attributed_row(1, 0, 60), unclicked_row(2, 219.999)]
    )
    # State holds two impressions, plus the last click replicated to each time bucket and salt it can match.
    assert count_state_rows(job) == 2 + 2 * live_attribution.DEFAULT_SALTS


def test_buffered_impression_matches_after_restart(spark, shown, clicked, output):
    def run_job():
        live_attribution.start_attribution_job(
            spark, shown.path, clicked.path, output
        ).finish()
        return spark.sql("SELECT * FROM ad_attribution")

    # In the first run, ad 1 is a hot key in both feeds and ad 2 in the click feed. The hot key changes after the restart.
    shown.put(*[make_impression(1, 0)] * 20, make_impression(2, 0))
    clicked.put(*[make_click(1, -1), make_click(2, -1)] * 10)
    assert_rows_equal(run_job(), [])
    shown.put(*[make_impression(3, 900)] * 100)
    clicked.put(make_click(1, 30), make_click(9, 900))
    assert_rows_equal(
        run_job(), [attributed_row(1, 0, 30)] * 20 + [unclicked_row(2, 0)]
    )
    assert run_job().count() == 21


def start_join(join_type, spark, impression_dir, click_dir, output, settings):
    if join_type in ("inner", "left"):
        paths = impression_dir.path, click_dir.path, output
        return live_attribution.start_attribution_job(
            spark, *paths, keep_unclicked=join_type == "left", settings=settings
        )
    start_job = (
        live_attribution.start_full_accounting
        if join_type == "full"
        else live_attribution.start_join_on_ad_id
    )
    return start_job(
        impression_dir.stream(spark), click_dir.stream(spark), output, settings=settings
    )


def state_partitions(spark, job, side):
    """Return the partition id of each state store row on one side of the join."""
    state_df = (
        spark.read.format("statestore")
        .option("joinSide", side)
        .load(f"{job.table.path}/_checkpoint")
    )
    return [row.partition_id for row in state_df.select("partition_id").collect()]


def state_keys(spark, job, side):
    """Return the join key of each state store row on one side of the join."""
    state_df = (
        spark.read.format("statestore")
        .option("joinSide", side)
        .load(f"{job.table.path}/_checkpoint")
    )
    return [tuple(row.key) for row in state_df.select("key").collect()]


@pytest.mark.parametrize("state_on_disk", [False, True], ids=["heap", "disk"])
@pytest.mark.parametrize("kind", ["inner", "left", "full", "id only"])
def test_output_is_exactly_once_after_crash_with_partial_state_commit(
    spark, shown, clicked, output, monkeypatch, kind, state_on_disk
):
    def commit_partial_state_and_crash(batch_df, batch_id):
        partition_counts = (
            spark.sparkContext.runJob(batch_df.rdd, lambda rows: [len(list(rows))], [i])
            for i in range(4)
        )
        committed_count = next(count for (count,) in partition_counts if count)
        raise OSError(
            f"power cut with {len(impression_offsets) - committed_count} impressions unsaved"
        )

    def start_crashing_sink(stream_df, table, write, *args, **kwargs):
        return original_sink(
            stream_df, table, commit_partial_state_and_crash, *args, **kwargs
        )

    settings = replace(
        IN_MEMORY_SETTINGS, state_partitions=4, state_on_disk=state_on_disk
    )
    shown.put(make_impression(7, 0))
    start_join(kind, spark, shown, clicked, output, settings).finish()
    impression_offsets = [millis / 1000 for millis in range(30_000)]
    shown.put(*[make_impression(1, offset) for offset in impression_offsets])
    clicked.put(make_click(1, 40))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut with [1-9]"
    ):
        original_sink = sinks.for_each_delivery
        patch.setattr(sinks, "for_each_delivery", start_crashing_sink)
        start_join(kind, spark, shown, clicked, output, settings).finish()

    clicked.put(make_click(1, 50))
    pairs_df = (
        start_join(kind, spark, shown, clicked, output, settings)
        .finish()
        .select("impression_time", "click_time")
    )
    expected = [
        (time_at(seconds=offset), time_at(seconds=click_offset))
        for click_offset in (40, 50)
        for offset in impression_offsets
    ]
    assert Counter(pairs_df.collect()) == Counter(expected)


@pytest.mark.parametrize("kind", ["left", "id only"])
def test_salting_spreads_new_hot_key_without_doubling_state_size(
    spark, shown, clicked, output, kind
):
    settings = replace(IN_MEMORY_SETTINGS, state_partitions=16)
    start_join(kind, spark, shown, clicked, output, settings).finish()
    shown.put(*[make_impression(1, 30)] * 3000)
    clicked.put(
        *[make_click(1, 20)] * 30, *[make_click(ad_id, 20) for ad_id in range(2, 272)]
    )
    job = start_join(kind, spark, shown, clicked, output, settings)
    job.finish()
    left_partitions, right_partitions = (
        state_partitions(spark, job, side) for side in ("left", "right")
    )
    assert (
        len(left_partitions) == 3000
        and max(Counter(left_partitions).values()) < 0.55 * 3000
    )
    assert len(left_partitions + right_partitions) < 2 * 3300


def test_replayed_ad_id_join_replicates_clicks_only_for_hot_keys(spark, tmp_path):
    edge_case_ids = (None, 0, -1)
    impressions = [make_impression(1, 30)] * 5000 + [
        make_impression(ad_id, 30) for ad_id in (2, 2, *edge_case_ids)
    ]
    impressions.append((3, None, time_at(hours=7), None, None))
    clicks = [make_click(ad_id, 20) for ad_id in (1, 2, 2, 3, 4, *edge_case_ids)] + [
        (2, None, time_at(hours=7))
    ]
    write_parquet(tmp_path / "ad_impressions.parquet", impressions, IMPRESSIONS.schema)
    write_parquet(tmp_path / "ad_clicks.parquet", clicks, CLICKS.schema)
    with mock.patch.object(
        Replay, "finish", autospec=True, side_effect=Replay.finish
    ) as finish_spy:
        pairs_df = ad_streams.stream_join_on_ad_id(spark, str(tmp_path))

    shown_at = time_at(seconds=30)
    clicked_at = time_at(seconds=20)
    assert_rows_equal(
        pairs_df,
        [(1, shown_at, clicked_at)] * 5000
        + [(2, shown_at, clicked_at)] * 4
        + [(2, shown_at, None)] * 2
        + [(3, None, clicked_at)],
    )
    state_rows_per_ad = Counter(
        ad_id for ad_id, *_ in state_keys(spark, finish_spy.call_args.args[1], "right")
    )
    assert state_rows_per_ad == {1: 8, 2: 3, 3: 1, 4: 1}


def test_ad_id_join_disables_state_row_count_tracking(spark, shown, clicked, output):
    shown.put(*[make_impression(ad_id, 0) for ad_id in range(1, 11)])
    job = start_join(
        "id only",
        spark,
        shown,
        clicked,
        output,
        replace(IN_MEMORY_SETTINGS, state_on_disk=True),
    )
    job.finish()
    assert len(state_keys(spark, job, "left")) == 10 and count_state_rows(job) <= 0


@pytest.mark.parametrize(
    "files_per_delivery", [1, None], ids=["file by file", "all at once"]
)
@pytest.mark.parametrize("kind", ["inner", "left", "full"])
def test_row_exactly_at_allowed_lateness_matches_regardless_of_batching(
    spark, shown, clicked, output, kind, files_per_delivery
):
    shown.put(make_impression(1, 70), make_impression(7, 100, lag=0))
    for row in (
        make_click(8, 100, lag=0),
        make_click(9, 100, lag=0),
        make_click(1, 80, lag=20),
    ):
        clicked.put(row)
    job = start_join(
        kind,
        spark,
        shown,
        clicked,
        output,
        replace(IN_MEMORY_SETTINGS, files_per_delivery=files_per_delivery),
    )
    assert_rows_equal(job.finish().drop("outcome"), [attributed_row(1, 70, 80)])


@pytest.mark.parametrize("state_on_disk", [False, True], ids=["heap", "disk"])
@pytest.mark.parametrize("leader", ["impressions", "clicks"])
def test_restart_restores_leading_feed_watermark(
    spark, shown, clicked, output, leader, state_on_disk
):
    def run_job():
        return start_join(
            "left",
            spark,
            shown,
            clicked,
            output,
            replace(IN_MEMORY_SETTINGS, state_on_disk=state_on_disk),
        ).finish()

    steps = [
        lambda: shown.put(make_impression(2, 4200)),
        lambda: clicked.put(make_click(9, 3540)),
    ]
    advance_leading_feed, advance_lagging_feed = (
        steps if leader == "impressions" else reversed(steps)
    )
    shown.put(make_impression(1, 0))
    advance_leading_feed()
    assert_rows_equal(run_job(), [])
    advance_lagging_feed()
    assert_rows_equal(run_job(), [unclicked_row(1, 0)])


@pytest.mark.parametrize("kind", ["left", "full"])
def test_state_is_checkpointed_as_snapshots_without_changelog(
    spark, shown, clicked, output, kind
):
    shown.put(make_impression(1, 0))
    start_join(
        kind,
        spark,
        shown,
        clicked,
        output,
        replace(IN_MEMORY_SETTINGS, state_on_disk=True),
    ).finish()
    suffixes = {file.suffix for file in Path(output).rglob("*")}
    assert ".zip" in suffixes and ".changelog" not in suffixes


def test_full_outer_join_replicates_click_only_to_candidate_time_buckets(
    spark, shown, clicked, output
):
    shown.put(
        make_impression(1, 240),
        make_impression(2, 299.999),
        make_impression(3, 300),
        make_impression(8, 800),
    )
    unmatched = [(2, 360), (4, 299.999), (5, 300), (6, 359.999), (7, 360), (7, 360)]
    clicked.put(
        make_click(1, 300),
        make_click(2, 359.999),
        make_click(3, 360),
        *[make_click(*row) for row in unmatched],
        make_click(9, 800),
    )
    job = start_join("full", spark, shown, clicked, output, IN_MEMORY_SETTINGS)
    matched = [
        (*attributed_row(*row), "matched")
        for row in [(1, 240, 300), (2, 299.999, 359.999), (3, 300, 360)]
    ]
    assert_rows_equal(
        job.finish(),
        matched
        + [
            (None, None, ad_id, time_at(seconds=offset), "no_impression")
            for ad_id, offset in unmatched
        ],
    )
    assert count_state_rows(job) == 1 + live_attribution.DEFAULT_SALTS


def test_single_feed_join_skips_state_lookups_for_row_counts(spark, tmp_path, output):
    event_log = LandingDirectory(tmp_path / "events", EVENTS)
    event_log.put(*[(10 * i + 1, time_at(), 1, "view") for i in range(100)])
    job = live_attribution.start_feed_attribution(spark, event_log.path, output)
    job.finish()
    metrics = job.queries[0].recentProgress[0].stateOperators[0].customMetrics
    assert (
        metrics["rocksdbPutCount"] >= 100
        and metrics["rocksdbGetCount"] < 1.5 * metrics["rocksdbPutCount"]
    )


def test_unfiltered_late_click_matches_buffered_impression_without_extra_replication(
    spark, shown, clicked, output
):
    shown.put(make_impression(1, 299), make_impression(2, 350))
    clicked.put(make_click(2, 370, lag=100))
    clicked.put(make_click(1, 355, lag=200))
    paths = shown.path, clicked.path, output
    job = live_attribution.start_attribution_job(
        spark, *paths, screened=False, settings=IN_MEMORY_SETTINGS
    )
    assert_rows_equal(
        job.finish(), [attributed_row(1, 299, 355), attributed_row(2, 350, 370)]
    )
    assert count_state_rows(job) == 2 + 3 * live_attribution.DEFAULT_SALTS


def test_replay_salts_hot_key_without_replicating_other_clicks(
    spark, tmp_path, monkeypatch
):
    def start_and_capture_job(*args, **kwargs):
        jobs.append(original_start(*args, **kwargs))
        return jobs[-1]

    jobs = []
    original_start = live_attribution.start_attribution_job
    monkeypatch.setattr(
        live_attribution, "start_attribution_job", start_and_capture_job
    )
    ad_ids = [1] * 6000 + list(range(2, 102))
    write_parquet(
        tmp_path / "ad_impressions.parquet",
        [make_impression(ad_id, 100) for ad_id in ad_ids],
        IMPRESSIONS.schema,
    )
    write_parquet(
        tmp_path / "ad_clicks.parquet",
        [make_click(ad_id, 110, lag=90) for ad_id in set(ad_ids)],
        CLICKS.schema,
    )
    pairs_df = ad_streams.ad_attribution_best_effort(spark, str(tmp_path))
    assert Counter(pairs_df.collect()) == Counter(
        attributed_row(ad_id, 100, 110) for ad_id in ad_ids
    )
    assert (
        len(state_keys(spark, jobs[0], "right")) == 100 + live_attribution.DEFAULT_SALTS
    )
    assert max(Counter(state_keys(spark, jobs[0], "left")).values()) < 0.3 * 6000


def test_new_job_orders_state_keys_by_time_bucket_before_ad_id(
    spark, shown, clicked, output
):
    shown.put(make_impression(2, 0), make_impression(1, 300))
    job = start_join("left", spark, shown, clicked, output, IN_MEMORY_SETTINGS)
    job.finish()
    assert [key[-1] for key in sorted(state_keys(spark, job, "left"))] == [2, 1]


def test_restart_is_compatible_with_ad_id_first_state_keys(
    spark, shown, clicked, output, monkeypatch
):
    ad_id_first_join = attribution.build_attribution_join(
        salts=[Salts.for_every_key(live_attribution.DEFAULT_SALTS)]
    )
    ad_id_first_join = replace(
        ad_id_first_join, limits_per_slot=live_attribution.WINDOWS_PER_TIME_BUCKET
    )
    shown.put(make_impression(1, 0))
    with monkeypatch.context() as patch:
        patch.setattr(live_attribution, "_stream_rule", lambda *args: ad_id_first_join)
        start_join("left", spark, shown, clicked, output, IN_MEMORY_SETTINGS).finish()
    clicked.put(make_click(1, 30))
    assert_rows_equal(
        start_join("left", spark, shown, clicked, output, IN_MEMORY_SETTINGS).finish(),
        [attributed_row(1, 0, 30)],
    )


def test_allowed_lateness_is_calibrated_exactly_and_filters_late_rows(
    spark, shown, clicked, output
):
    lags = [*[0.5] * 98, 30.001, 900, -5]
    history_df = make_df(
        spark,
        [make_impression(1, 0, lag) for lag in lags] + [make_impression(None, 0, 999)],
        IMPRESSIONS.schema,
    )
    allowed_lateness = calibrate_allowed_lateness(
        history_df, make_df(spark, [make_click(0, 0, 999)], CLICKS.schema)
    )
    assert allowed_lateness == AllowedLateness(31 * clock.SECOND, 20 * clock.SECOND)

    shown.put(
        make_impression(1, 0, lag=31),
        make_impression(2, 0, lag=31.001),
        make_impression(3, 0.001),
        make_impression(4, 91.001),
    )
    clicked.put(make_click(9, 500))
    paths = shown.path, clicked.path, output
    job = live_attribution.start_attribution_job(
        spark, *paths, allowances=allowed_lateness, settings=IN_MEMORY_SETTINGS
    )
    assert_rows_equal(job.finish(), [unclicked_row(1, 0)])


def test_event_log_attribution_is_identical_for_split_and_direct_pipelines(
    spark, tmp_path, output
):
    event_log = LandingDirectory(tmp_path / "events", EVENTS)
    event_log.put((10, time_at(), 1, "view"), (11, time_at(), 1, "view"))
    event_log.put(
        (60, time_at(seconds=30), 1, "view"), (1000, time_at(seconds=81), 1, "view")
    )
    sinks.await_all(
        live_feeds.start_event_split(
            event_log.stream(spark), output, IN_MEMORY_SETTINGS
        )
    )
    paths = f"{output}/impression", f"{output}/click", output
    chained_df = live_attribution.start_attribution_job(
        spark, *paths, settings=IN_MEMORY_SETTINGS
    ).finish()
    direct_df = live_attribution.start_feed_attribution(
        spark, event_log.path, f"{output}/direct", settings=IN_MEMORY_SETTINGS
    ).finish()
    for result_df in (chained_df, direct_df):
        assert_rows_equal(result_df, [attributed_row(10, 0, 30), unclicked_row(11, 0)])


def test_impression_counts_include_pre_epoch_windows(spark, shown, output):
    pre_epoch_times = [datetime(1969, 12, 31, 23, 50), datetime(1, 1, 1)]
    shown.put(
        *[(1, event_time, time_at(), "/", "tv") for event_time in pre_epoch_times],
        make_impression(1, 0),
    )
    job = live_feeds.start_impression_counts(
        shown.stream(spark), output, settings=IN_MEMORY_SETTINGS
    )
    windows_df = job.finish().selectExpr("string(window_start)", "impression_count")
    assert_rows_equal(
        windows_df, [(event_time.isoformat(" "), 1) for event_time in pre_epoch_times]
    )


def test_unfiltered_late_click_matches_only_before_impression_is_evicted(
    spark, shown, clicked, output
):
    shown.put(make_impression(1, 0), make_impression(2, 0))
    clicked.put(make_click(1, 5, lag=45))
    for offset in (600, 610):
        shown.put(make_impression(8, offset))
        clicked.put(make_click(9, offset))
    clicked.put(make_click(2, 5, lag=700))
    paths = shown.path, clicked.path, output
    job = live_attribution.start_attribution_job(
        spark, *paths, screened=False, settings=IN_MEMORY_SETTINGS
    )
    assert_rows_equal(job.finish(), [attributed_row(1, 0, 5), unclicked_row(2, 0)])


def test_best_effort_finds_more_pairs_than_on_time_join_without_false_positives(
    spark, small_dir
):
    pairs_df = ad_streams.ad_attribution_best_effort(spark, small_dir).dropna()
    on_time_pairs_df = attribution.attribute_clicks(
        *feeds.on_time(*read_ad_feeds(spark, small_dir)), keep_unclicked=False
    )
    assert pairs_df.exceptAll(ads.attributed_pairs(spark, small_dir)).isEmpty()
    assert pairs_df.count() > on_time_pairs_df.count()


def test_click_dedup_emits_first_occurrence_and_evicts_expired_state(
    spark, clicked, output
):
    clicked.put(make_click(1, 0), make_click(1, 0), make_click(1, 0.001))
    clicked.put(make_click(2, 20, lag=0))
    clicked.put(make_click(2, 20, lag=0))
    clicked.put(make_click(1, 0, lag=20), make_click(3, 0, lag=20))
    clicked.put(make_click(4, 100))
    job = live_feeds.start_click_dedup(
        clicked.stream(spark), output, settings=IN_MEMORY_SETTINGS
    )
    job.finish()
    first_occurrences = [(1, 0, 0), (1, 0.001, 0), (2, 20, 1), (3, 0, 3), (4, 100, 4)]
    assert_rows_equal(
        job.table.read_deliveries(),
        [
            (ad_id, time_at(seconds=offset), batch_id)
            for ad_id, offset, batch_id in first_occurrences
        ],
    )
    assert count_state_rows(job) == 1


def test_late_row_is_dropped_once_earlier_micro_batch_closes_its_window(
    spark, shown, output
):
    shown.put(make_impression(1, 0), make_impression(1, 609.999))
    shown.put(make_impression(1, 1), make_impression(1, 610))
    shown.put(make_impression(1, 2), make_impression(1, 1210))
    job = live_feeds.start_impression_counts(
        shown.stream(spark), output, settings=IN_MEMORY_SETTINGS
    )
    assert_rows_equal(
        job.finish(),
        [
            (time_at(), time_at(minutes=10), 2),
            (time_at(minutes=10), time_at(minutes=20), 2),
        ],
    )
    assert (job.late_rows_dropped, count_state_rows(job)) == (1, 1)


def test_dropped_row_count_includes_batches_evicted_from_recent_progress(
    spark, shown, output, configure
):
    configure({"spark.sql.streaming.numRecentProgressUpdates": "2"})
    for offset in (700, 0, 1, 701, 702, 703):
        shown.put(make_impression(1, offset))
    job = live_feeds.start_impression_counts(
        shown.stream(spark), output, settings=IN_MEMORY_SETTINGS
    )
    job.finish()
    assert len(job.queries[0].recentProgress) < 3 and job.late_rows_dropped == 2


def test_click_rate_window_stays_open_for_last_attributable_click(
    spark, shown, clicked, output
):
    shown.put(make_impression(1, 599), make_impression(2, 599), make_impression(3, 700))
    clicked.put(make_click(9, 679))
    clicked.put(
        make_click(1, 659, lag=20), make_click(1, 659, lag=20), make_click(9, 680.001)
    )
    job = live_attribution.start_click_rate(
        shown.stream(spark), clicked.stream(spark), output, settings=IN_MEMORY_SETTINGS
    )
    assert_rows_equal(job.finish(), [(time_at(), time_at(minutes=10), 2, 1, 0.5)])
    assert count_state_rows(job) == 4


@pytest.mark.parametrize("state_on_disk", [False, True], ids=["heap", "disk"])
@pytest.mark.parametrize("leader", ["impressions", "clicks"])
def test_click_rate_restart_restores_leading_feed_watermark(
    spark, shown, clicked, output, leader, state_on_disk
):
    def run_job():
        streams = (shown.stream(spark), clicked.stream(spark))
        settings = replace(IN_MEMORY_SETTINGS, state_on_disk=state_on_disk)
        return live_attribution.start_click_rate(
            *streams, output, settings=settings
        ).finish()

    steps = [
        lambda: shown.put(make_impression(2, 1300)),
        lambda: clicked.put(make_click(9, 1300)),
    ]
    advance_leading_feed, advance_lagging_feed = (
        steps if leader == "impressions" else reversed(steps)
    )
    shown.put(make_impression(1, 0))
    clicked.put(make_click(1, 5))
    advance_leading_feed()
    assert_rows_equal(run_job(), [])
    advance_lagging_feed()
    first_window = (time_at(), time_at(minutes=10), 1, 1, 1.0)
    assert_rows_equal(run_job(), [first_window])
    shown.put(make_impression(3, 2000))
    clicked.put(make_click(9, 2000))
    assert_rows_equal(
        run_job(), [first_window, (time_at(minutes=20), time_at(minutes=30), 1, 0, 0.0)]
    )


def test_feed_validation_routes_every_row_to_clean_output_or_quarantine(
    spark, shown, clicked, output
):
    shown.put(
        make_impression(0, 0, lag=10),
        make_impression(1, 0, lag=10.001),
        make_impression(None, 0),
    )
    clicked.put(make_click(1, 0, lag=20), make_click(0, 0), make_click(1, 5, lag=-1))
    live_feeds.start_feed_validation(
        shown.stream(spark), clicked.stream(spark), output, IN_MEMORY_SETTINGS
    ).finish()
    assert_rows_equal(
        spark.read.parquet(f"{output}/clean/impression"),
        [make_impression(0, 0, lag=10)],
    )
    assert_rows_equal(
        spark.read.parquet(f"{output}/clean/click"), [make_click(1, 0, lag=20)]
    )
    assert_rows_equal(
        spark.read.parquet(f"{output}/quarantine").select("feed", "ad_id", "status"),
        [
            ("impression", 1, "late"),
            ("impression", None, "invalid"),
            ("click", 0, "invalid"),
            ("click", 1, "ahead"),
        ],
    )


def test_attribution_can_consume_feed_validation_output(spark, shown, clicked, output):
    shown.put(make_impression(1, 0), make_impression(2, 0, lag=60))
    clicked.put(make_click(1, 5), make_click(2, 5))
    live_feeds.start_feed_validation(
        shown.stream(spark), clicked.stream(spark), output, IN_MEMORY_SETTINGS
    ).finish()
    paths = f"{output}/clean/impression", f"{output}/clean/click", output
    assert_rows_equal(
        live_attribution.start_attribution_job(
            spark, *paths, settings=IN_MEMORY_SETTINGS
        ).finish(),
        [attributed_row(1, 0, 5)],
    )


def test_feeds_derived_from_counter_attribute_every_tenth_impression(
    spark, tmp_path, output
):
    def attribute_events(events_df):
        impressions_df = feeds.impressions_from_events(events_df, "value", "timestamp")
        return attribution.attribute_clicks(
            impressions_df, feeds.clicks_from_events(events_df, "value", "timestamp")
        )

    counter_df = spark.range(300).selectExpr(
        "id AS value", "timestamp_seconds(1700000000 + id) AS timestamp"
    )
    counter_df.write.parquet(str(tmp_path / "counter"))
    stream_df = read_parquet_stream(
        spark, str(tmp_path / "counter"), counter_df.schema, files_per_delivery=None
    )
    # The stream has not yet emitted the unclicked impressions of the last 90 seconds; only four of those 90 have a click.
    results_by_count = {
        300: attribute_events(counter_df),
        214: append_to_table(
            attribute_events(stream_df), output, settings=IN_MEMORY_SETTINGS
        ).finish(),
    }
    for expected_count, result_df in results_by_count.items():
        delays_df = result_df.dropna().select(
            "click_ad_id", clock.millis_between("impression_time", "click_time")
        )
        assert_rows_equal(delays_df, [(ad_id, 50_000) for ad_id in range(10, 250, 10)])
        assert result_df.count() == expected_count


def test_backfill_is_idempotent(spark, output):
    impressions_df = make_df(
        spark, [make_impression(1, 0), make_impression(0, 0)], IMPRESSIONS.schema
    )
    clicks_df = make_df(
        spark, [make_click(1, 5, lag=9000), make_click(0, 5)], CLICKS.schema
    )
    for _ in range(2):
        assert_rows_equal(
            attribution.backfill(impressions_df, clicks_df, output),
            [attributed_row(1, 0, 5), unclicked_row(0, 0)],
        )


def test_late_click_merge_retracts_unclicked_row_and_is_idempotent(spark, output):
    impressions_df = make_df(
        spark,
        [make_impression(1, 50), make_impression(1, 50), make_impression(2, 0)],
        IMPRESSIONS.schema,
    )
    clicks_df = make_df(spark, [make_click(1, 70, lag=9000)], CLICKS.schema)
    table = AttributionTable(spark, output)
    table.build_from_on_time_rows(impressions_df, clicks_df)

    retracted = (1, time_at(seconds=50), None)
    inserted = (1, time_at(seconds=50), time_at(seconds=70))
    assert_rows_equal(
        table.merge_late_rows(impressions_df, clicks_df),
        [(*retracted, 2, 0), (*inserted, 0, 2)],
    )
    assert_rows_equal(table.merge_late_rows(impressions_df, clicks_df), [])
    assert_rows_equal(table.read(), [(*inserted, 2), (2, time_at(), None, 1)])


def test_click_enrichment_reads_each_micro_batch_once(spark, clicked, output):
    impressions = [
        make_impression(1, 50),
        make_impression(1, 50),
        make_impression(2, 0),
        make_impression(None, 50),
        (3, None, time_at(), None, None),
    ]
    clicked.put(make_click(1, 70), make_click(1, 70), *[make_click(2, 61)] * 3)
    clicked.put(make_click(2, 60), *[(3, None, time_at())] * 2)
    clicked.put(make_click(None, 50), make_click(0, 50))
    history_df = make_df(spark, impressions, IMPRESSIONS.schema)
    job = live_attribution.start_click_enrichment(
        clicked.stream(spark), history_df, output
    )
    page_and_device = ("/news/today", "phone")
    null_fields = (None, None, None)
    matched = [(1, time_at(seconds=70), time_at(seconds=50), *page_and_device)] * 4 + [
        (2, time_at(seconds=60), time_at(), *page_and_device)
    ]
    assert_rows_equal(
        job.finish(),
        matched
        + [(2, time_at(seconds=61), *null_fields)] * 3
        + [(3, None, *null_fields)] * 2,
    )
    assert [
        progress.numInputRows for progress in job.queries[0].recentProgress[:2]
    ] == [5, 3]
