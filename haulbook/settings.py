"""Business parameters shared by every report and job."""

from __future__ import annotations

import json
from dataclasses import dataclass, fields
from decimal import Decimal
from pathlib import Path

MAX_FACTOR_DECIMALS = 3


@dataclass(frozen=True)
class Settings:
    """Criteria for monitored deliveries, and targets for the reported metrics.

    Carrier, town and region lists are loaded as reference data: see ``sources.rules``.
    """

    home_state: str = "SP"
    company_a: str = "09"
    company_b: str = "30"

    redelivery_motive: int = 2014
    departure_window_days: int = 7
    out_of_hours_reason: str = "FORA DE HORARIO"
    weight_band_limits: tuple[int, ...] = (20, 50, 100)

    # Operator A's scheduled loads are scaled by this factor; operator B's are not scaled.
    weight_factor: Decimal = Decimal("1.1")
    evening_route: str = "VESPERTINA"
    evening_tl_label: str = "TL"
    fresh_route: str = "FRESCAL"

    # Overall metrics use the target; per-day, per-shift and per-vehicle metrics use the goal.
    occupancy_target: int = 80
    occupancy_goal: int = 84
    occupancy_floor: int = 60
    cost_target: Decimal = Decimal("0.67")
    fleet_target: int = 80
    fleet_goal: int = 90
    fleet_floor: int = 70

    break_even_step_kg: int = 100

    def __post_init__(self) -> None:
        for name in ("weight_factor", "cost_target"):
            object.__setattr__(self, name, Decimal(str(getattr(self, name))))
        object.__setattr__(self, "weight_band_limits", tuple(self.weight_band_limits))
        if self.weight_factor != round(self.weight_factor, MAX_FACTOR_DECIMALS):
            raise ValueError(
                f"weight_factor may have at most {MAX_FACTOR_DECIMALS} decimal places"
            )
        if self.company_a == self.company_b:
            raise ValueError("company_a and company_b must differ")
        if self.departure_window_days < 0:
            raise ValueError("departure_window_days must not be negative")
        if self.break_even_step_kg < 1:
            raise ValueError("break_even_step_kg must be positive")
        limits = list(self.weight_band_limits)
        if not limits or limits != sorted(set(limits)):
            raise ValueError(
                "weight_band_limits must be a rising list of at least one limit"
            )

    @classmethod
    def from_file(cls, path: str) -> Settings:
        """Read a JSON object whose keys override the defaults."""
        overrides = json.loads(
            Path(path).read_text(encoding="utf-8"), parse_float=Decimal
        )
        unknown_keys = sorted(set(overrides) - {field.name for field in fields(cls)})
        if unknown_keys:
            raise ValueError(f"unknown settings in {path}: {', '.join(unknown_keys)}")
        return cls(**overrides)


DEFAULTS = Settings()
