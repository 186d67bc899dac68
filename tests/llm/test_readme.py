"""Tests that the example in the subpackage's README runs as written."""

import re
from pathlib import Path

from evenkeel import llm
from tests.llm.corpora import make_edge_case_rows, table


def test_readme_example_runs(spark, tmp_path):
    readme = Path(llm.__file__).with_name("README.md").read_text()
    [example] = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    namespace = {
        "spark": spark,
        "folder": tmp_path,
        "docs": table(spark, make_edge_case_rows()),
    }
    exec(example, namespace)
    assert namespace["sequences"].count() > 0
