"""Standardize column names so that header variants map to the same column.

Names are trimmed and lowercased, and each run of non-alphanumeric characters becomes one
underscore. Duplicate names get the first available suffix (`_1`, `_2`, ...).
This never produces names like `__salt`, so the library uses those for its internal columns.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"


def is_working(name: str) -> bool:
    """Check whether `name` is an internal column rather than a source column."""
    return name.startswith("__")


def standardize_names(names: Iterable[str], reserved: Sequence[str] = ()) -> list[str]:
    """Standardize a header's column names, avoiding collisions with `reserved` names."""
    used_names = list(reserved)
    for name in names:
        base_name = "_".join(re.split(r"[\W_]+", name.strip())).lower()
        candidates = itertools.chain(
            [base_name], (f"{base_name}_{n}" for n in itertools.count(1))
        )
        used_names.append(
            next(candidate for candidate in candidates if candidate not in used_names)
        )
    return used_names[len(reserved) :]


def standard_names(header: Column, reserved: Sequence[str] = ()) -> Column:
    """Apply the `standardize_names` rules to an array column holding one header per row."""

    def normalize_name(name: Column) -> Column:
        stripped = F.regexp_replace(
            name, rf"\A{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z", ""
        )
        return F.lower(F.regexp_replace(stripped, r"[^\p{L}\p{N}]++", "_"))

    def append_unique_name(acc: Column, base_name: Column) -> Column:
        suffixes = F.sequence(F.lit(1), F.size(acc))
        candidates = F.transform(
            suffixes, lambda n: F.concat(base_name, F.lit("_"), n.cast("string"))
        )
        first_available = F.get(F.array_except(candidates, acc), 0)
        name = F.when(F.array_contains(acc, base_name), first_available).otherwise(
            base_name
        )
        return F.concat(acc, F.array(name))

    reserved_names = F.array(*map(F.lit, reserved)).cast("array<string>")
    return F.aggregate(
        F.transform(header, normalize_name),
        reserved_names,
        append_unique_name,
        lambda acc: F.slice(acc, len(reserved) + 1, F.size(acc)),
    )
