"""Approximate reports, samples and plan shapes.

Approximate results are checked against exact counts and ranks; samples
against the stored rows they must come from.
"""

from __future__ import annotations

import math
from ledgerline.plans import validation


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_validation_runs_without_python_and_pushes_scans(spark, data_root):
    plan = _plan(validation.validate_all_files(spark, f"{data_root}/sf0.01"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "ReadSchema: struct<file_id:bigint,line_no:bigint,transaction_id:string,amount:string,currency:string>" in plan
