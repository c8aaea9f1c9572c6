"""The command line lists the queries and runs one."""

from __future__ import annotations

import os
import subprocess
import sys

from tests.conftest import tables

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def run(*args: str) -> subprocess.CompletedProcess:
    return subprocess.run([sys.executable, "-m", "recordgate", *args], cwd=REPO, capture_output=True,
                          text=True, timeout=600)


def test_list_names_the_queries():
    out = run("list")
    assert out.returncode == 0
    names = out.stdout.split()
    assert {"dq_gate", "enrich", "lapse_rate_by_segment", "policy_change_stream", "policy_history"} <= set(names)
    assert "stored_lapse_model" not in names


def test_query_writes_its_result(tmp_path):
    out_dir = str(tmp_path / "result")
    done = run("query", "dq_status_summary", "--tables", tables("sf0.001"), "--out", out_dir)
    assert done.returncode == 0, done.stderr[-2000:]
    assert any(f.endswith(".parquet") for f in os.listdir(out_dir))


def test_batch_run_into_catalog_tables(tmp_path):
    env = dict(os.environ, PYTHONPATH=REPO)
    done = subprocess.run(
        [sys.executable, "-m", "recordgate", "run", "--tables", tables("sf0.001"), "--database", "default",
         "--export", str(tmp_path / "extracts")],
        cwd=str(tmp_path), env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert "gold:" in done.stdout and "bronze schema" in done.stdout
    assert (tmp_path / "spark-warehouse" / "gold_policies").is_dir()
    assert (tmp_path / "extracts" / "gold").is_dir()
