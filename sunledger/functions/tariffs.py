"""Electricity tariff calculations using exact decimal arithmetic."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

_ENERGY_TYPE = "decimal(18,3)"


@dataclass(frozen=True)
class FlatTariff:
    """Flat-rate tariff with a single price per kWh, including tax."""

    rate: Decimal

    def cost(self, kwh: Column) -> Column:
        """Return the unrounded cost of `kwh`. Negative energy has a negative cost."""
        return kwh.cast(_ENERGY_TYPE) * F.lit(self.rate)


@dataclass(frozen=True)
class BlockTariff:
    """Inclining block tariff: `rates[i]` applies up to `limits[i]` kWh, and the last rate above the last limit."""

    limits: tuple[int, ...]
    rates: tuple[Decimal, ...]
    tax_factor: Decimal = Decimal(1)

    def __post_init__(self) -> None:
        if len(self.rates) != len(self.limits) + 1:
            raise ValueError("A block tariff needs one more rate than limits")
        if any(low >= high for low, high in pairwise((0, *self.limits))):
            raise ValueError("Block limits must be positive and ascending")

    def cost(self, kwh: Column) -> Column:
        """Return the unrounded cost of `kwh` including tax, or 0 for zero or negative energy."""
        energy = kwh.cast(_ENERGY_TYPE)
        capped_usages = [F.least(energy, F.lit(limit)) for limit in self.limits] + [
            energy
        ]
        charges = [
            F.greatest(usage - lower_bound, F.lit(0)) * F.lit(rate * self.tax_factor)
            for usage, lower_bound, rate in zip(
                capped_usages, (0, *self.limits), self.rates
            )
        ]
        return F.when(energy.isNotNull(), sum(charges[1:], charges[0]))

    def block(self, kwh: Column) -> Column:
        """Return the 1-based index of the block containing `kwh`. Upper limits are inclusive."""
        return sum(((kwh > limit).cast("int") for limit in self.limits), F.lit(1))


@dataclass(frozen=True)
class Tariffs:
    """The flat and block tariffs compared in reports."""

    flat: FlatTariff
    block: BlockTariff


# Residential prices in rand per kWh: a flat rate including tax, and four block rates excluding 15 percent tax.
DEFAULT_TARIFFS = Tariffs(
    flat=FlatTariff(Decimal("4.50")),
    block=BlockTariff(
        limits=(100, 400, 650),
        rates=(
            Decimal("2.9790"),
            Decimal("3.4864"),
            Decimal("3.7983"),
            Decimal("4.0948"),
        ),
        tax_factor=Decimal("1.15"),
    ),
)


def round_money(amount: Column) -> Column:
    """Round an amount half up to cents."""
    return amount.cast("decimal(18,2)")


def compute_savings(
    tariff: FlatTariff | BlockTariff, load_kwh: Column, grid_kwh: Column
) -> Column:
    """Return the cost of the total load minus the cost of grid imports, unrounded and floored at 0."""
    return F.greatest(tariff.cost(load_kwh) - tariff.cost(grid_kwh), F.lit(0))
