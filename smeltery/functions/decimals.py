"""Exact decimal arithmetic.

When a product's precision exceeds 38 digits, Spark reduces its scale, so a score would be
rounded twice. Multiplying the unscaled integer values avoids that.
"""

from dataclasses import dataclass
from decimal import Decimal

from smeltery.model.tables import MEASURE

_WHOLE_DIGITS, _PLACES = 15, 4


@dataclass(frozen=True)
class Exact:
    """A fixed-point decimal equal to ``units * 10 ** -scale``; null if it overflows 38 digits."""

    units: str
    scale: int

    @classmethod
    def of(cls, expr: str, scale: int = _PLACES) -> "Exact":
        """Wrap a decimal expression that has at most ``scale`` decimal places."""
        return cls(f"cast(({expr}) * {10**scale} AS decimal(38,0))", scale)

    def __mul__(self, other: "Exact") -> "Exact":
        return Exact(
            f"try_multiply({self.units}, {other.units})", self.scale + other.scale
        )

    def percent(self) -> "Exact":
        """Return this value divided by 100."""
        return Exact(self.units, self.scale + 2)

    def exceeds(self, threshold: Decimal) -> str:
        """Check whether the unrounded value exceeds a threshold."""
        return f"({self.units} > {int(threshold.scaleb(self.scale))})"

    def rounded(self) -> str:
        """Round half-up to the ``MEASURE`` type; null on overflow."""
        bounded_units = (
            f"try_cast({self.units} AS decimal({_WHOLE_DIGITS + self.scale},0))"
        )
        rounded_units = f"round({bounded_units}, {_PLACES - self.scale})"
        return f"try_cast({rounded_units} * 1e-{self.scale}BD AS {MEASURE})"


def exact_sum(measure: str) -> str:
    """Sum a measure at maximum decimal precision to avoid overflow."""
    return f"sum(cast({measure} AS decimal(38,{_PLACES})))"


def mean(measure: str) -> str:
    """Average a measure as a double. The sum is exact, so row order cannot affect the result."""
    return f"try_divide(double({exact_sum(measure)}), count({measure}))"
