"""Settings of the integration and warehouse jobs.

Defaults reproduce the master system's established behaviour; the boolean options
switch on corrections of its known quirks.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class IntegrationConfig:
    # Offsets that move source ids into their own range in the master.
    location_offset: int = 1000
    officer_offset: int = 2000
    reporter_offset: int = 500
    crime_offset: int = 1000
    # New crime types are numbered after this base (501, 502, ...).
    crime_type_base: int = 500
    # Fallbacks when a lookup finds nothing.
    default_crime_type: int = 110
    default_station: int = 22
    # Constants written by the integration.
    witness_type: int = 800
    statement_type: str = "Initial Report"
    statement_location: str = "Wales"
    work_desc: str = "Wales Crime Investigation"
    open_days: int = 30
    # Rank bands: rank <= 2 is grade 1, rank <= 4 is grade 3, anything else 5.
    grade_bands: tuple[tuple[int, int], ...] = ((2, 1), (4, 3))
    default_grade: int = 5
    # Opt-in corrections.
    continue_keys: bool = False
    dedupe_batch: bool = False
    single_space: bool = False
    null_safe: bool = False
    one_per_crime: bool = False
    crime_match: str = "date"  # "date" (report time) or "id" (re-keyed id)


@dataclass(frozen=True)
class MartConfig:
    valid_statuses: tuple[str, ...] = ("OPEN", "CLOSED")
    keep_unknown: bool = False
    time_base: int = 1
    station_base: int = 1
    crime_type_base: int = 101
    # Declared maximum lengths (characters).
    mart_lengths: dict = field(
        default_factory=lambda: {
            "dim_station": {"station_name": 100},
            "dim_status": {"status_desc": 20},
            "dim_crimetype": {"crime_type_desc": 50},
            "fact_crime": {"fk_status": 20},
        }
    )
    star_lengths: dict = field(
        default_factory=lambda: {
            "dim_station": {"station_name": 20, "region": 20},
            "dim_status": {"status_name": 20},
            "dim_crimetype": {"crime_type_name": 20},
        }
    )


DEFAULT_INTEGRATION = IntegrationConfig()
DEFAULT_MART = MartConfig()
