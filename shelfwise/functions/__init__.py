"""Column expressions and row-selection helpers shared by the operators."""

from shelfwise.functions.rank import first_per, last_per
from shelfwise.functions.text import (
    is_blank,
    iso_timestamp,
    status_label,
    strip,
    truncated_number,
)

__all__ = [
    "first_per", "last_per", "is_blank",
    "iso_timestamp", "status_label", "strip", "truncated_number",
]
