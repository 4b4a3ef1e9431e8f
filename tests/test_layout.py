"""The library stands alone: it imports nothing from outside its package."""

from __future__ import annotations

import ast
import pathlib
import sys

PACKAGE = pathlib.Path(__file__).resolve().parent.parent / "starmetrics"


def _imports(path: pathlib.Path) -> set[str]:
    tree = ast.parse(path.read_text(encoding="utf-8"))
    found = set()
    for node in ast.walk(tree):
        if isinstance(node, ast.Import):
            found.update(a.name.split(".")[0] for a in node.names)
        elif isinstance(node, ast.ImportFrom) and node.module:
            found.add(node.module.split(".")[0])
    return found


def test_library_imports_only_itself_and_installed_packages():
    installed = {"numpy", "pandas", "pyarrow", "pyspark", "xxhash", "zstandard"}
    allowed = {"starmetrics", *installed, *sys.stdlib_module_names}
    for path in PACKAGE.rglob("*.py"):
        assert _imports(path) <= allowed, (path, _imports(path) - allowed)


def test_library_names_no_data_folder():
    for path in PACKAGE.rglob("*.py"):
        text = path.read_text(encoding="utf-8")
        assert "/root/" not in text and "testdata" not in text, path
