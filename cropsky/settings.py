"""Run configuration: countries, years, start time and indicator rules."""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime


@dataclass(frozen=True)
class RunSettings:
    """Parameters of one indicator run.

    Attributes:
        countries: The countries to compute, or ``None`` for the whole catalog.
        years: The years to compute, or ``None`` for the calendar year before ``run_time``.
        run_time: Written to the ``ts`` column of every fact.
        longitude_rule: ``"wrap"``, or ``"abs_shift"`` to reproduce the legacy rule's output.
        skip_missing: Exclude missing readings instead of treating them as 0.
        share_of_observed: Use the number of cells observed that day as the denominator of shares,
            instead of the number of points in the region.
        strict: Fail before producing facts if a region has missing days or no cells. Jobs that
            compute only one variable or only changed facts skip this check.
    """

    countries: Sequence[str] | None = None
    years: Sequence[int] | None = None
    run_time: datetime = field(default_factory=datetime.now)
    longitude_rule: str = "wrap"
    skip_missing: bool = False
    share_of_observed: bool = False
    strict: bool = False

    @property
    def target_years(self) -> list[int]:
        """The years to compute, deduplicated and sorted."""
        return (
            [self.run_time.year - 1] if self.years is None else sorted(set(self.years))
        )

    def require_wrapped_longitudes(self) -> None:
        """Raise unless the longitude rule is ``"wrap"``, which jobs that read grid files need."""
        if self.longitude_rule != "wrap":
            raise ValueError("grid files are always decoded with wrapped longitudes")

    @property
    def scope_label(self) -> str:
        """A short hash shared by runs that compute the same facts, regardless of run time."""
        countries = None if self.countries is None else sorted(set(self.countries))
        rules = (self.longitude_rule, self.skip_missing, self.share_of_observed)
        return hashlib.sha256(
            repr((countries, self.target_years, rules)).encode()
        ).hexdigest()[:16]

    @property
    def run_label(self) -> str:
        """A short run ID that lets a restarted run identify its completed steps."""
        return f"{self.run_time:%Y%m%dT%H%M%S}-{self.scope_label}"


# Defaults for jobs called without settings, fixed so that their results are reproducible.
REPORT_YEAR = 2024
RECORD_YEARS = (2022, 2023, 2024)
REPORT_RUN = RunSettings(years=(REPORT_YEAR,), run_time=datetime(2025, 1, 15, 6))
