"""Helpers for running jobs concurrently and capturing their query plans."""

import re

import pytest

UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas|Window \[.*\n(?:.*Sort \[.*\n)?.*Exchange SinglePartition"
)
