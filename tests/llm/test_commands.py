"""End-to-end tests for every CLI command, using synthetic data."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chatlake import cli, llm
from chatlake.llm.commands import COMMANDS

TEXT = "the very same words"
TABLE = {
    **dict.fromkeys(["doc_id", "vec_id", "item_id", "conv_id", "turn"], [1, 2]),
    **dict.fromkeys(["lang", "source", "role", "url"], ["a", "a"]),
    "text": [TEXT, TEXT],
    "html": ["<p>one", "<nav>menu</nav>two"],
    "embedding": [[1.0, 0.0], [1.0, 0.1]],
}


@pytest.fixture
def run(spark, tmp_path):
    """Run a command line with ``@`` replaced by ``tmp_path`` and return the sorted values of an output column."""
    pq.write_table(pa.table(TABLE), tmp_path / "rows")

    def run_command(line: str, column: str) -> list:
        argv = f"{line} --output @/{column}".replace("@", str(tmp_path)).split()
        cli.execute(spark, cli.build_parser(llm, COMMANDS, plans={}).parse_args(argv))
        return sorted(pq.read_table(tmp_path / column)[column].to_pylist())

    return run_command


@pytest.mark.parametrize(
    ("line", "column", "values"),
    [
        ("extract-text @/rows", "text", ["one", "two"]),
        ("identify-languages @/rows @/rows", "lang_pred", ["a", "a"]),
        ("score-toxicity @/rows", "predicted", [0, 0]),
        ("link-documents @/rows", "kept", [False, True]),
        ("link-embeddings @/rows --threshold 0.99", "class_id", [1, 1]),
        ("cut-repeats @/rows --min-bytes 10", "text", ["", ""]),
        ("find-quotations @/rows @/rows --window 3", "n_hit", [4, 4]),
        ("mix-sources @/rows --weights a=3 b=1 --block-size 1", "position", [0, 1]),
        ("format-preferences @/rows @/rows", "n_prompt_turns", [1, 1]),
    ],
)
def test_command_writes_expected_output(run, line, column, values):
    assert run(line, column) == values


def test_convert_arc_and_read_warc_round_trip(run, tmp_path):
    (tmp_path / "old.arc").write_bytes(
        b"dns:a.example 192.0.2.7 19961104142103 text/dns 3\nabc\n"
    )
    assert run("convert-arc @/*.arc @/warc", "n_records") == [1]
    assert run("read-warc @/warc", "payload") == [b"abc"]
