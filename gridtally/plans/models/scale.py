"""Per-zone scaling that keeps the models numerically stable for values of any magnitude.

Models work on values divided by the zone's typical magnitude. This prevents overflow, stops any one
zone from dominating a pooled fit, and defines spikes relative to their own zone.
"""

import sys

import numpy as np
from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from gridtally.functions import ColumnOrName
from gridtally.functions.validity import clamp

# Values used in a fit are capped at this multiple of the zone's scale.
MAX_MULTIPLE = 100.0
# Scale of a zone whose values are all zero, in the unit of the measure.
_MIN_SCALE = 10.0


def typical_scale(values: ColumnOrName, window: WindowSpec | None = None) -> Column:
    """Return a spike-resistant geometric mean scale, as an aggregate or over `window` if given."""
    mean_log = F.avg(F.ln(_MIN_SCALE + F.abs(values)))
    return clamp_to_finite(F.exp(mean_log if window is None else mean_log.over(window)))


def clamp_to_finite(number: ColumnOrName) -> Column:
    """Clamp values that have overflowed to the finite float range."""
    return clamp(number, sys.float_info.max)


def scale_values(values: np.ndarray) -> tuple[np.ndarray, float]:
    """Return one zone's scaled and clipped values, and the scale factor. NaNs are preserved."""
    scale_factor = _MIN_SCALE + np.nanquantile(np.abs(values), 0.5, method="lower")
    return (values / scale_factor).clip(-MAX_MULTIPLE, MAX_MULTIPLE), scale_factor


def unscale_values(scaled: np.ndarray, scale_factor: float) -> np.ndarray:
    """Undo the scaling applied by `scale_values`, ensuring that the results are finite."""
    with np.errstate(over="ignore"):
        return np.nan_to_num(scaled * scale_factor)
