"""Tests for writing subsets without sorting the rows first."""

from coppice.jobs.preparation import write_subsets


def test_write_subsets_avoids_sort_in_unconfigured_session(spark, output):
    session = spark.newSession()
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    session.conf.unset(config_key)
    written_df = write_subsets(
        session.range(90).selectExpr("id", "concat('set_', id % 3) AS subset"), output
    )

    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "InsertIntoHadoopFsRelationCommand" in plan
    assert "Sort " not in plan
    assert written_df.count() == 90
    assert session.conf.get(config_key, None) is None
