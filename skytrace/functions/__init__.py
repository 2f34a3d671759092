"""Column expressions shared by the operators. All are Spark built-ins, so they stay
inside whole-stage code generation."""

from skytrace.functions.classify import (
    altitude_level,
    flight_region,
    flight_region_strict,
    ground_status,
    velocity_bin,
    velocity_kmh,
)
from skytrace.functions.numeric import (
    clipped_log1p,
    epoch_to_timestamp,
    heading_cos,
    heading_sin,
    micros_literal,
    safe_ratio,
)

__all__ = [
    "altitude_level", "flight_region", "flight_region_strict", "ground_status", "velocity_bin",
    "velocity_kmh", "clipped_log1p", "epoch_to_timestamp", "heading_cos", "heading_sin",
    "micros_literal", "safe_ratio",
]
