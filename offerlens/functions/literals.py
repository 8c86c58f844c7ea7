"""Arrays of numbers as constants in a plan."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: np.ndarray) -> Column:
    """A nested array of doubles, handed over as one text. `F.lit` would make a call per number."""
    kind = "array<" * values.ndim + "double" + ">" * values.ndim
    return F.from_json(F.lit(json.dumps(values.tolist())), kind)
