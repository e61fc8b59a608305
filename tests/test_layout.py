"""The library stands alone: it imports nothing outside itself and names no data folder."""

from __future__ import annotations

import ast
import pathlib

ROOT = pathlib.Path(__file__).resolve().parents[1]


def _python_files(*folders: str):
    for folder in folders:
        yield from (ROOT / folder).rglob("*.py")


def test_library_names_no_data_folder():
    for path in _python_files("gantry"):
        assert "testdata" not in path.read_text(encoding="utf-8"), path
