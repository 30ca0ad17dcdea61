"""Tests that the categorical job decodes the one-hot flags once and reuses the result for every fit."""

from coppice.jobs import training
from coppice.learning import growth
from coppice.schema import LINE_FIELDS
from tests.support import executed_plan, make_feature_row


def test_every_fit_reads_cached_decoded_rows(spark, tmp_path, output, monkeypatch):
    def spy_to_blocks(examples, subsets):
        plans.append(executed_plan(examples))
        return original_to_blocks(examples, subsets)

    plans, original_to_blocks = [], growth.to_blocks
    monkeypatch.setattr(growth, "to_blocks", spy_to_blocks)
    parcels = [
        make_feature_row(soil=1 + i % 2, elevation=i, cover_type=1 + i % 2)
        for i in range(120)
    ]
    csv_path = tmp_path / "delivery.csv"
    csv_path.write_text(
        "".join(
            ",".join(str(parcel[name]) for name in LINE_FIELDS) + "\n"
            for parcel in parcels
        )
    )

    report = training.train_on_categories(spark, str(csv_path), output).first()
    assert (report.used_rows, report.skipped_rows, report.weighted_f1) == (120, 0, 1.0)
    assert ["InMemoryTableScan" in plan for plan in plans] == [True, True]
