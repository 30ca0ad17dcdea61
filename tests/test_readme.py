"""Tests that the README example runs as written."""

import re
from pathlib import Path

from coppice.jobs.deployment import load_deployed_model


def test_library_example_logs_deployable_model(spark, small_dir, output):
    [example] = re.findall(
        r"```python\n(.*?)```",
        (Path(__file__).parents[1] / "README.md").read_text(),
        re.DOTALL,
    )
    exec(example, {"spark": spark, "tables": small_dir, "output": output})
    assert load_deployed_model(spark, output).nodes.count() > 1
