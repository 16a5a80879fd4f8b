"""Parse missing values, amounts and IDs from raw strings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder strings treated as missing values.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "null",
    "NULL",
    "None",
    "nan",
    "NaN",
    "-nan",
    "-NaN",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_DECIMAL = r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"


def null_if_missing(text: Column) -> Column:
    """Replace values that exactly match one of `MISSING_TOKENS` with null."""
    return F.when(~text.isin(*MISSING_TOKENS), text)


def parse_amount(text: Column) -> Column:
    """Parse a finite decimal number as a double, or return null if invalid.

    The regex rejects values that a plain cast would accept, such as `1d`, `NaN` and `0x1p3`.
    Adding zero normalizes -0.0 to 0.0.
    """
    amount = F.when(text.rlike(_DECIMAL), text.try_cast("double")) + 0.0
    return F.nullif(F.nullif(amount, F.lit(float("inf"))), F.lit(float("-inf")))


def parse_id(value: Column) -> Column:
    """Cast an ID to bigint, or return null if invalid."""
    return value.try_cast("bigint")


def non_missing_to_json(
    names: Column, values: Column, but: Sequence[str] = ()
) -> Column:
    """Serialize non-missing fields to JSON, sorting keys so equal rows match; null if empty."""

    def build_entry(name: Column, index: Column) -> Column:
        return F.struct(
            name.alias("name"), null_if_missing(F.get(values, index)).alias("value")
        )

    def should_include(entry: Column) -> Column:
        return ~entry["name"].isin(*but) & entry["value"].isNotNull()

    entries = F.sort_array(F.filter(F.transform(names, build_entry), should_include))
    return F.nullif(F.to_json(F.map_from_entries(entries)), F.lit("{}"))
