"""Tests that streaming jobs restarted after a mid-batch failure produce the same tables as uninterrupted runs."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from coppice.jobs import serving
from coppice.jobs.deployment import load_deployed_model
from coppice.operators.profile import compute_measure_means
from coppice.operators.staging import production_versions
from coppice.plans import deliveries_sql, registry_sql, scoring_sql, tracker_sql
from coppice.schema import FEATURES
from coppice.sources import keyed_table
from coppice.sources.inbox import backfill, read_inbox
from coppice.sources.models import read_saved_trees
from coppice.sources.production import Production
from coppice.sources.registry import Registry
from coppice.sources.tables import read_table, table_path, write_table
from coppice.streaming import field_checks, loading, monitoring, scoring, sinks, tracker
from coppice.streaming.copies import deduplicate_within_batches
from coppice.streaming.loading import load_lines
from tests.support import (
    assert_same_rows,
    write_to_inbox,
    executed_plan,
    collect_sorted_rows,
    run_sql,
    read_table_rows,
)


@pytest.fixture
def run_with_a_crash(spark, odd_dir, tmp_path, monkeypatch):
    """Run a job, fail its first batch after writing but before the checkpoint commit, then restart with more input."""
    failed_batches = []

    def each_batch_failing_once(stream_df, output, name, process_batch):
        def process_and_fail_once(batch_df, batch_label):
            process_batch(batch_df, batch_label)
            if not failed_batches:
                failed_batches.append(batch_label)
                raise RuntimeError("power cut")

        return sinks.each_batch(stream_df, output, name, process_and_fail_once)

    for module in (field_checks, loading, monitoring, scoring, serving, tracker):
        monkeypatch.setattr(module, "each_batch", each_batch_failing_once)

    def run(job, *table_names):
        def start_job():
            return job(
                *[read_inbox(spark, str(tmp_path / name), name) for name in table_names]
            )

        for name in table_names:
            write_to_inbox(tmp_path / name, name, read_table_rows(odd_dir, name)[1::2])
        with pytest.raises(StreamingQueryException, match="power cut"):
            start_job()
        for name in table_names:
            write_to_inbox(tmp_path / name, name, read_table_rows(odd_dir, name)[::2])
        return start_job()

    return run


@pytest.fixture
def assert_stated(odd_dir):
    return lambda result_df, statement: assert_same_rows(
        collect_sorted_rows(result_df), collect_sorted_rows(run_sql(odd_dir, statement))
    )


@pytest.fixture(scope="module")
def model(spark, odd_dir):
    return load_deployed_model(spark, odd_dir)


def test_each_message_is_scored_or_quarantined_exactly_once(
    spark, odd_dir, output, model, run_with_a_crash, assert_stated
):
    predictions_df = run_with_a_crash(
        partial(scoring.score_messages, model, output=output), "parcel_feed"
    )
    assert_stated(predictions_df, scoring_sql.DEPLOY_STREAM_SCORING)

    quarantined_df = spark.read.parquet(
        table_path(output, "quarantined_messages")
    ).drop("batch")
    incomplete_df = read_table(spark, odd_dir, "parcel_feed").where(
        " OR ".join(f"{name} IS NULL" for name in FEATURES)
    )
    assert (
        collect_sorted_rows(quarantined_df)
        == collect_sorted_rows(incomplete_df.distinct())
        != []
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (scoring.update_latest_cover, scoring_sql.SCHEDULED_SCORING_UPSERT),
        (monitoring.track_prediction_mix, scoring_sql.STREAM_PREDICTION_MIX),
    ],
    ids=["latest cover", "prediction mix"],
)
def test_predictions_are_counted_exactly_once(
    output, model, run_with_a_crash, assert_stated, job, statement
):
    assert_stated(
        run_with_a_crash(partial(job, model, output=output), "parcel_feed"), statement
    )


def test_measures_are_counted_exactly_once(
    spark, odd_dir, output, run_with_a_crash, assert_stated
):
    job = partial(
        monitoring.track_measures,
        compute_measure_means(read_table(spark, odd_dir, "parcels")),
        output=output,
    )
    assert_stated(
        run_with_a_crash(job, "parcel_feed"), scoring_sql.STREAM_FEATURE_SUMMARY
    )


def test_salted_join_writes_each_check_prediction_pair_exactly_once(
    spark, output, model, monkeypatch, run_with_a_crash, assert_stated
):
    monkeypatch.setattr(field_checks, "ROWS_PER_SALT", 10)
    job = partial(field_checks.track_field_checks, model, output=output)
    weekly_confusion_df = run_with_a_crash(job, "parcel_feed", "field_checks")
    assert_stated(weekly_confusion_df, scoring_sql.STREAM_FIELD_CHECK_CONFUSION)

    pairs = collect_sorted_rows(
        spark.read.parquet(table_path(output, "matched_pairs")),
        "check_id",
        "message_id",
    )
    assert (
        len(pairs)
        == len(set(pairs))
        == sum(row.pairs for row in weekly_confusion_df.collect())
        > 0
    )


def test_salting_spreads_skewed_parcel_with_few_messages_and_many_checks(spark):
    id_exprs = "IF(id < 3, id, NULL) AS message_id", "IF(id < 3, NULL, id) AS check_id"
    predictions_df, checks_df = field_checks.salt_join_sides(
        spark.range(5003).selectExpr("1L AS parcel_id", *id_exprs)
    )
    group_sizes = [
        row_count
        for *_, row_count in checks_df.groupBy("message_salt", "check_salt")
        .count()
        .collect()
    ]
    assert (len(group_sizes), sum(group_sizes), predictions_df.count()) == (
        10,
        5000,
        30,
    )
    assert max(group_sizes) < 1.2 * field_checks.ROWS_PER_SALT


def test_each_line_is_loaded_or_quarantined_exactly_once(
    output, run_with_a_crash, assert_stated
):
    line_counts_df = run_with_a_crash(
        partial(load_lines, output=output), "parcel_lines"
    )
    assert_stated(line_counts_df, deliveries_sql.STREAM_LOAD_PARCEL_FILES)


def test_stream_serving_matches_batch_serving(spark, odd_dir, output, run_with_a_crash):
    production = Production(spark, f"{output}/production")
    production.publish(
        production_versions(read_table(spark, odd_dir, "model_versions")),
        read_saved_trees(spark, odd_dir),
    )
    stream_result_df = run_with_a_crash(
        partial(serving.serve_messages, production, output=output), "parcel_feed"
    )
    batch_result_df = serving.serve(
        spark,
        production.folder,
        table_path(odd_dir, "parcel_feed"),
        f"{output}/at_once",
    )
    assert collect_sorted_rows(stream_result_df) == collect_sorted_rows(batch_result_df)
    assert set(collect_sorted_rows(stream_result_df, "outcome")) == {
        ("scored",),
        ("incomplete",),
        ("not_published",),
    }


def test_scored_rows_are_counted_exactly_once(output, run_with_a_crash, assert_stated):
    scores_df = run_with_a_crash(
        partial(tracker.track_run_scores, output=output), "trial_predictions"
    )
    assert_stated(scores_df, tracker_sql.STREAM_RUNNING_METRICS)


def test_each_metric_is_upserted_or_rejected(
    spark, odd_dir, output, run_with_a_crash, assert_stated
):
    latest_df = run_with_a_crash(
        partial(tracker.track_latest_metrics, output=output), "run_metrics"
    )
    assert_stated(latest_df, tracker_sql.LATEST_METRICS_UPSERT)

    rejected_df = spark.read.parquet(table_path(output, "rejected_metrics")).drop(
        "metric_value"
    )
    assert_stated(
        rejected_df,
        "SELECT * EXCLUDE (metric_value) FROM run_metrics WHERE isfinite(metric_value) IS NOT TRUE",
    )


def test_leaderboard_is_correct_with_many_buckets(
    spark, odd_dir, output, monkeypatch, run_with_a_crash, assert_stated
):
    monkeypatch.setattr(keyed_table, "BUCKET_BYTES", 300)
    monkeypatch.setattr(tracker, "id_range", lambda column: column)
    job = partial(
        tracker.track_leaderboard, read_table(spark, odd_dir, "runs"), output=output
    )
    assert_stated(
        run_with_a_crash(job, "run_metrics"), tracker_sql.STREAM_TRIAL_LEADERBOARD
    )


def test_each_request_is_applied_or_rejected_exactly_once(
    spark, odd_dir, output, run_with_a_crash, assert_stated
):
    registry = Registry(spark, output).seed(
        read_table(spark, odd_dir, "model_versions")
    )
    versions_df = run_with_a_crash(
        partial(tracker.follow_stage_requests, registry), "stage_requests"
    )
    stages_df = versions_df.select(
        "model_name",
        "version_no",
        "current_stage",
        "promotions",
        "last_request.requested_at",
    )
    assert_stated(stages_df, registry_sql.APPLY_STAGE_REQUESTS)

    rejected_df = spark.read.parquet(table_path(output, "rejected_requests")).drop(
        "batch"
    )
    unmatched_requests_sql = "SELECT DISTINCT * FROM stage_requests ANTI JOIN model_versions USING (model_name, version_no)"
    assert_stated(rejected_df, unmatched_requests_sql)


def test_restart_reads_only_new_files(spark, odd_dir, tmp_path, output):
    lines = read_table_rows(odd_dir, "parcel_lines")
    inbox = tmp_path / "inbox"

    def load_and_count_lines() -> int:
        line_counts = load_lines(
            read_inbox(spark, str(inbox), "parcel_lines"), output
        ).collect()
        return sum(row.loaded_lines + row.quarantined_lines for row in line_counts)

    write_to_inbox(inbox, "parcel_lines", lines[:100])
    assert load_and_count_lines() == 100
    # Deliberately corrupt the processed file so that reading it again would fail.
    (inbox / "delivery-0.parquet").write_bytes(b"no longer Parquet")
    write_to_inbox(inbox, "parcel_lines", lines[100:])
    assert load_and_count_lines() == load_and_count_lines() == len(lines)


@pytest.mark.parametrize("files", [1, 9])
def test_backfill_limits_batch_size_with_same_runs_and_rows_for_any_file_layout(
    spark, odd_dir, tmp_path, output, files
):
    checks_df = read_table(spark, odd_dir, "field_checks")
    batches_per_run = []
    write_table(checks_df.repartition(files), str(tmp_path), "field_checks")

    def record_batches(stream_df) -> None:
        batches = []
        sinks.run_until_caught_up(
            spark,
            sinks.each_batch(
                stream_df,
                output,
                "seen",
                lambda batch_df, _: batches.append(collect_sorted_rows(batch_df)),
            ),
        )
        batches_per_run.append(batches)

    backfill(
        spark,
        str(tmp_path),
        ["field_checks"],
        output,
        record_batches,
        max_batch_bytes=1,
    )
    files_per_run = [
        list(tmp_path.glob(f"**/inbox/delivery-{i}/*.parquet")) for i in range(3)
    ]
    assert list(map(len, batches_per_run)) == list(map(len, files_per_run))
    assert (len(batches_per_run[0]) > 1) == (files > 1)
    assert_same_rows(
        [row for batches in batches_per_run for batch in batches for row in batch],
        collect_sorted_rows(checks_df),
    )


def test_streaming_config_does_not_leak_into_session(spark, odd_dir, output):
    backfill(
        spark,
        odd_dir,
        ["parcel_lines"],
        output,
        partial(load_lines, output=output),
        starts=2,
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.streams.active == []


def test_hot_key_is_partially_deduplicated_before_shuffle(spark):
    skewed_df = spark.range(60_000, numPartitions=2).selectExpr(
        "IF(id % 3 = 0, -1L, id) AS message_id"
    )
    deduplicated_df = deduplicate_within_batches(skewed_df, "message_id")
    assert "Exchange" not in executed_plan(deduplicated_df)
    assert deduplicated_df.distinct().count() == 40_001
    assert deduplicated_df.where("message_id = -1").count() <= 6
