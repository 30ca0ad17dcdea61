"""Tests for temporary Spark configuration overrides."""

from contextlib import ExitStack

from coppice.session import WIDE_PASS_SETTINGS, with_settings


def test_settings_are_restored_only_after_last_context_exits(spark):
    with ExitStack() as first_context:
        first_context.enter_context(with_settings(spark, WIDE_PASS_SETTINGS))
        with with_settings(spark, WIDE_PASS_SETTINGS):
            first_context.close()
            assert spark.conf.get("spark.sql.codegen.hugeMethodLimit", None) == "8000"
    assert spark.conf.get("spark.sql.codegen.hugeMethodLimit", None) is None
    assert spark.conf.get("spark.sql.codegen.maxFields", None) == "50"
