"""Built-in column expressions used by the trade jobs."""

from tickflow.functions.numbers import (
    SUM_TYPE,
    add_up,
    as_double,
    exact_sum,
    finite_or_null,
    is_finite,
    number_from_text,
    ratio,
)
from tickflow.functions.payload import payload_text, typed_wire_fields, wire_keys_present, wire_struct
from tickflow.functions.timefmt import epoch_seconds, render_epoch_ms, wall_clock, wall_seconds
from tickflow.functions.trade import is_anomaly, trade_direction, trade_value

__all__ = [
    "SUM_TYPE",
    "add_up",
    "as_double",
    "epoch_seconds",
    "exact_sum",
    "finite_or_null",
    "is_anomaly",
    "is_finite",
    "number_from_text",
    "payload_text",
    "ratio",
    "render_epoch_ms",
    "trade_direction",
    "trade_value",
    "wall_clock",
    "wall_seconds",
    "typed_wire_fields",
    "wire_keys_present",
    "wire_struct",
]
