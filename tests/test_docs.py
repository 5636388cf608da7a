"""Test that the documentation is in sync with the code."""

import re
import shlex
from pathlib import Path

from traceloom.cli import build_parser
from traceloom.plans.catalog import get_all_queries
from traceloom.scaling import limits

REPO_ROOT = Path(__file__).parents[1]
README = (REPO_ROOT / "README.md").read_text()


def test_quick_start_prints_documented_output(spark, capsys, monkeypatch):
    [example] = re.findall(r"```python\n(.*?)```", README, re.DOTALL)
    monkeypatch.setattr("traceloom.session.build_session", lambda: spark)
    exec(example, {})
    assert example.splitlines()[-1].partition("| ")[2] in capsys.readouterr().out


def test_example_commands_are_valid():
    commands = re.findall(
        r"^python -m traceloom (.*)", README.replace("\\\n", ""), re.MULTILINE
    )
    assert (
        len([build_parser().parse_args(shlex.split(command)) for command in commands])
        == 3
    )


def test_every_limit_is_documented():
    for limit in vars(limits).values():
        if isinstance(limit, limits.Limit):
            assert f"`{limit.setting.rpartition('.')[2]}`" in README


def test_every_query_is_documented():
    documented_queries = re.findall(
        r"^\| `(\w+)`", (REPO_ROOT / "docs/queries.md").read_text(), re.MULTILINE
    )
    assert sorted(documented_queries) == sorted(get_all_queries())
