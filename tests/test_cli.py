"""End-to-end CLI tests, from CSV input to scored messages."""

import pytest

from coppice.cli import main
from coppice.plans.catalog import QUERIES
from coppice.schema import LINE_FIELDS
from tests.support import at, write_to_inbox, make_feature_row, collect_sorted_rows


def run(*args) -> None:
    main([str(arg) for arg in args])


def test_list_prints_every_query_with_description(capsys):
    run("list")
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(QUERIES)
    assert all(description.endswith(".") for description in descriptions.values())


def test_query_prints_and_writes_result(spark, odd_dir, tmp_path, capsys):
    run("query", odd_dir, "class_distribution", "--output", tmp_path)
    assert "cumulative_share" in capsys.readouterr().out
    result_df = spark.read.parquet(str(tmp_path / "class_distribution.parquet"))
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        QUERIES["class_distribution"](spark, odd_dir)
    )


def test_query_writes_side_outputs_to_output_dir(spark, odd_dir, tmp_path):
    run("query", odd_dir, "load_parcel_files", "--output", tmp_path)
    loaded_df = spark.read.parquet(str(tmp_path / "load_parcel_files.parquet"))
    quarantined_df = spark.read.parquet(
        str(tmp_path / "load_parcel_files" / "quarantined_lines.parquet")
    )
    assert sorted(
        collect_sorted_rows(loaded_df, "line_id")
        + collect_sorted_rows(quarantined_df, "line_id")
    ) == [(i,) for i in range(300)]


def test_scoring_fails_without_a_model(spark, odd_dir, tmp_path):
    with pytest.raises(SystemExit, match="no run named 'misspelt'"):
        run(
            "score",
            odd_dir,
            f"{odd_dir}/parcel_feed.parquet",
            tmp_path,
            "--run-name",
            "misspelt",
        )
    with pytest.raises(SystemExit, match="No model has been published"):
        run(
            "serve", tmp_path / "production", f"{odd_dir}/parcel_feed.parquet", tmp_path
        )


def test_promoted_model_is_served_only_after_publish(spark, tmp_path):
    csv_path, tracker_dir, registry_dir, inbox = (
        tmp_path / name for name in ("parcels.csv", "tracker", "registry", "inbox")
    )
    messages = [
        make_feature_row(
            message_id=elevation, parcel_id=1, received_at=at(0), elevation=elevation
        )
        for elevation in (5, 900)
    ]
    write_to_inbox(inbox, "parcel_feed", messages)

    def run_search(low_class: int, high_class: int, *options: str) -> None:
        parcels = [
            make_feature_row(
                elevation=i, cover_type=low_class if i < 150 else high_class
            )
            for i in range(300)
        ]
        csv_path.write_text(
            "\n".join(
                ",".join(str(parcel[name]) for name in LINE_FIELDS)
                for parcel in parcels
            )
        )
        run("search", csv_path, tracker_dir, "--budget", 6, *options)

    def get_predictions(command: str, model_dir, *options: str) -> list[int]:
        output_dir = tmp_path / f"scores-{len(list(tmp_path.iterdir()))}"
        run(command, model_dir, inbox, output_dir, *options)
        predictions_df = spark.read.parquet(str(output_dir / "predictions.parquet"))
        return [
            prediction
            for _, prediction in collect_sorted_rows(
                predictions_df, "message_id", "prediction"
            )
        ]

    def serve(base_dir, *options: str) -> list[int]:
        return get_predictions(
            "serve", base_dir / "production", "--model", "best_tree", *options
        )

    def register_and_promote() -> None:
        run("register", tracker_dir, registry_dir)
        run("promote", registry_dir, "--model", "best_tree")

    run_search(2, 7)
    register_and_promote()
    run("publish", tracker_dir, registry_dir)
    run_search(3, 1, "--no-publish", "--strategy", "random")
    register_and_promote()
    assert (
        get_predictions("score", tracker_dir)
        == get_predictions("score-stream", tracker_dir)
        == [3, 1]
    )
    assert serve(tracker_dir) == serve(registry_dir) == [2, 7]
    run("publish", tracker_dir, registry_dir)
    assert serve(registry_dir) == serve(registry_dir, "--stream") == [3, 1]
