"""Schema definitions for the clickstream and transactions datasets."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

INGEST_DATE = "ingest_date"
# In fixed-schema tables, stores the non-missing values of extra source columns as JSON.
OTHER_FIELDS = "other_fields"
# When schemas differ between deliveries, lists the columns present in each row's delivery.
COLUMNS_SENT = "__columns_sent"


@dataclass(frozen=True)
class Dataset:
    """A daily input dataset, defined by its name and the SQL type of each column after cleaning."""

    name: str
    types: Mapping[str, str]
    time_column: str

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> str:
        """The cleaned schema as a DDL string."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.types.items())

    @property
    def raw_schema(self) -> str:
        """The raw table schema as a DDL string. All source columns except IDs are strings."""
        fields = [
            f"{name} {dtype if dtype == 'bigint' else 'string'}"
            for name, dtype in self.types.items()
        ]
        return ", ".join([*fields, f"{INGEST_DATE} date"])

    @property
    def id_type(self) -> str:
        return self.types["user_id"]

    def as_text(self, sql_type: str) -> Dataset:
        """Return a copy with all `sql_type` columns, such as `bigint` IDs, typed as strings."""
        types = {
            name: "string" if dtype == sql_type else dtype
            for name, dtype in self.types.items()
        }
        return replace(self, types=types)


CLICKSTREAM = Dataset(
    name="clickstream",
    types={
        "user_id": "bigint",
        "session_id": "string",
        "page_url": "string",
        "click_time": "timestamp",
    },
    time_column="click_time",
)

TRANSACTIONS = Dataset(
    name="transactions",
    types={
        "transaction_id": "bigint",
        "user_id": "bigint",
        "amount": "double",
        "currency": "string",
        "txn_time": "timestamp",
    },
    time_column="txn_time",
)

DATASETS = {dataset.name: dataset for dataset in (CLICKSTREAM, TRANSACTIONS)}

# Payment currencies accepted by the shop.
ACCEPTED_CURRENCIES = ("USD", "EUR", "GBP", "INR", "JPY")
