"""Feed specification: which raw columns a delivery must carry, how each one
is normalised, which columns identify a row version and which pair corrections.

The default instance, MOVEMENTS, describes the daily client-movement feed.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class FeedSpec:
    # Raw columns every delivered file must declare, in report order.
    required_columns: tuple[str, ...]
    # Raw column renamed on the way in (raw name -> normalised name).
    renames: tuple[tuple[str, str], ...]
    # Normalised data columns, in the order that feeds the content hash.
    data_columns: tuple[str, ...]
    # Business key that pairs a vanished row with an appeared one.
    business_key: tuple[str, ...]
    # Normalised column holding the movement date; None if deliveries are always dated by whoever loads them.
    date_column: str | None = "date"
    # Normalised column holding the direction and the inflow code, if there is one.
    direction_column: str | None = "type"
    inflow_code: str = "entrada"
    outflow_code: str = "salida"
    amount_column: str | None = "amount"
    amount_type: str = "decimal(18,2)"
    # Raw text columns that are only cleaned, and those that are also lower-cased.
    cleaned_columns: tuple[str, ...] = ()
    folded_columns: tuple[str, ...] = ()
    # Columns that are taken as they are delivered, with their types.
    exact_columns: tuple[tuple[str, str], ...] = ()
    # Columns without which no row may be published.
    filled_columns: tuple[str, ...] = ("client_id",)
    # Date layouts tried in order on cleaned text: (shape regex, separator, part order).
    date_formats: tuple[tuple[str, str], ...] = field(default_factory=tuple)

    def raw_name(self, normalised: str) -> str:
        for raw, new in self.renames:
            if new == normalised:
                return raw
        return normalised

    def column_type(self, name: str) -> str:
        """The type of a data column in the published tables."""
        return dict([*self.exact_columns, (self.date_column, "date"), (self.amount_column, self.amount_type)]).get(name, "string")

    def raw_type(self, raw: str) -> str:
        """The type that a raw column is read with."""
        exact = {self.raw_name(name): kind for name, kind in self.exact_columns}
        return exact.get(raw, "double" if self.amount_column and raw == self.raw_name(self.amount_column) else "string")


# The client-movement feed.  Required raw columns, in the order reports list them.
MOVEMENTS = FeedSpec(
    required_columns=(
        "id_cliente", "date", "product", "type", "fund", "amount", "description", "commercial_name",
    ),
    renames=(("id_cliente", "client_id"),),
    data_columns=(
        "client_id", "date", "product", "type", "fund", "amount", "description", "commercial_name",
    ),
    business_key=("client_id", "date", "product", "fund", "type"),
    cleaned_columns=("client_id", "product", "description", "commercial_name"),
    folded_columns=("fund",),
    # Year-month-day first, then day/month/year; four-digit years, optional leading zeros.
    date_formats=(
        (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "-", "ymd"),
        (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "/", "dmy"),
    ),
)
