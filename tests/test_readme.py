"""Tests that the README's Python examples run as written."""

import re
from pathlib import Path

README = Path(__file__).parents[1] / "README.md"


def test_python_examples_run(spark, tmp_path):
    examples = re.findall(r"```python\n(.*?)```", README.read_text(), re.DOTALL)
    namespace = {"spark": spark, "folder": tmp_path}
    exec("\n".join(examples), namespace)
    assert namespace["outcome"].skewed
    assert namespace["load"].records_per_key().first().partition_key == "web_main"
