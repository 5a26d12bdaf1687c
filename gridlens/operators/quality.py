"""Checks of published roll-ups against their detail, and coverage listings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUCCESS = "SUCCESS"
FAILURE = "FAILURE"
SKIPPED = "SKIPPED"
TOLERANCE = 1e-4


def check_status(diff: Column, skipped: Column, tolerance: float = TOLERANCE) -> Column:
    """'SKIPPED' where ``skipped`` holds, 'SUCCESS' if |diff| < tolerance, else 'FAILURE'."""
    return (F.when(skipped, F.lit(SKIPPED))
             .when(F.abs(diff) < F.lit(tolerance), F.lit(SUCCESS))
             .otherwise(F.lit(FAILURE)))
