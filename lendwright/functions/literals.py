"""Array, map and struct literals."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def typed_literal(value: Any, data_type: str) -> Column:
    """Convert a nested Python value to a literal of ``data_type``, such as ``map<string, double>``.

    Catalyst constant-folds the JSON during planning. This takes a single JVM call instead of
    one per element, and doubles retain full precision.
    """
    return from_json(lit(json.dumps(value)), data_type)
