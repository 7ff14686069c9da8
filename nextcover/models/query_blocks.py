"""Candidate rows for ranker training, binned and materialized once for reuse across fits."""

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from math import ceil
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from nextcover.operators.skew import estimate_partitions_from_count
from nextcover.runtime import checkpoint, partition_with_position

ROWS_PER_TASK = 100_000
"""Each task emits partial aggregates for all nodes of a tree level, and needs this many rows to amortise the cost."""

GROUP_INDEX = 0
_ROWS_PER_JOINED_TASK = 1_000_000
_QUERY_LEVEL_COLUMNS = ("part", "weight", "is_renewal")
