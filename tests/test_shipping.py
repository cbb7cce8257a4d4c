"""Pandas-backed operators run where executors cannot import the package."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

REPO = Path(__file__).resolve().parents[1]

SCRIPT = f"""
import sys
sys.path.insert(0, {str(REPO)!r})  # only this process sees the package
from pyspark.sql import SparkSession
from ledgerfleet.operators import search
from ledgerfleet.sources import LEDGER_SCHEMA, typed_loans
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
fields = [f.name for f in LEDGER_SCHEMA.fields][1:]
rows = []
for i, (days, debt) in enumerate([("10", "0"), ("200", "900"), ("400", "50"), ("0", "5000")] * 5):
    rec = dict.fromkeys(fields)
    rec.update(days_late=days, company_debt=debt, total_due="1000", outstanding=str(100 * (i % 7)))
    rows.append((i, *[rec[f] for f in fields]))
loans = typed_loans(spark.createDataFrame(rows, LEDGER_SCHEMA))
print("bands", search.monotone_score_bands(loans).count())
print("weights", search.score_weight_search(loans, [1, 2], [0, 3], [0, 1]).count())
"""


def test_pandas_operators_run_without_the_package_on_executors(tmp_path):
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run(
        [sys.executable, "-c", SCRIPT], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600
    )
    assert "bands" in done.stdout and "weights 1" in done.stdout, done.stderr[-2000:]
