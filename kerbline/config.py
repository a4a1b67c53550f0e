"""Full refresh configuration: source paths, layer paths and the silver column mapping."""

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from os import PathLike
from typing import Literal

from kerbline.schemas import COLLISION_FIELDS, METRICS, export_header

# First reporting year. Silver retains earlier crashes; gold and weather exclude earlier years.
FIRST_YEAR = 2020


def _require_choice(value: str, choices: Sequence[str]) -> None:
    if value not in choices:
        raise ValueError(
            f"Unknown source format {value!r}; expected one of {list(choices)}"
        )


@dataclass(frozen=True)
class CollisionLayout:
    """Ordered mapping of the selected export columns to their silver column names.

    ``metrics`` lists the count columns, which are parsed as integers in silver
    and summed in gold.
    """

    rename_map: Mapping[str, str] = field(
        default_factory=lambda: {export_header(name): name for name in COLLISION_FIELDS}
    )
    metrics: Sequence[str] = METRICS

    def __post_init__(self) -> None:
        object.__setattr__(self, "metrics", tuple(dict.fromkeys(self.metrics)))
        target_cols = list(self.rename_map.values())
        if len(set(target_cols)) < len(target_cols):
            raise ValueError(
                f"The rename map gives several columns the same name: {target_cols}"
            )
        missing_cols = [
            name
            for name in ("crash_date", "borough", *self.metrics)
            if name not in target_cols
        ]
        if missing_cols:
            raise ValueError(
                f"The rename map does not produce these columns: {missing_cols}"
            )


DEFAULT_LAYOUT = CollisionLayout()


@dataclass(frozen=True)
class ExportSource:
    """A raw export: CSV with a header row, or a Parquet table with the same columns.

    Set ``multi_line`` only if quoted fields contain line breaks. A multiline file is read by a single
    task, and its malformed records cannot be quarantined.
    """

    path: str
    format: Literal["csv", "parquet"] = "csv"
    multi_line: bool = False

    def __post_init__(self) -> None:
        _require_choice(self.format, ("csv", "parquet"))


@dataclass(frozen=True)
class HolidaySource:
    """The holiday feed: JSON files at ``path/<year>/<country>``, or a Parquet table of responses."""

    path: str
    format: Literal["json", "parquet"] = "json"
    country: str = "US"
    years: Sequence[int] = tuple(range(FIRST_YEAR, 2026))

    def __post_init__(self) -> None:
        _require_choice(self.format, ("json", "parquet"))


@dataclass(frozen=True)
class RefreshConfig:
    """Configuration for a full refresh. Directories are paths or URIs, and ``run_log`` is optional."""

    bronze: str
    silver: str
    gold: str
    collisions: ExportSource
    holidays: HolidaySource
    weather: ExportSource
    layout: CollisionLayout = DEFAULT_LAYOUT
    first_year: int = FIRST_YEAR
    run_log: str | None = None


def load_config(path: str | PathLike) -> RefreshConfig:
    """Load a :class:`RefreshConfig` from a TOML file whose keys and tables match its fields."""
    with open(path, "rb") as file:
        settings = tomllib.load(file)
    section_classes = {
        "collisions": ExportSource,
        "holidays": HolidaySource,
        "weather": ExportSource,
        "layout": CollisionLayout,
    }
    sections = {
        name: cls(**settings[name])
        for name, cls in section_classes.items()
        if name in settings
    }
    return RefreshConfig(**(settings | sections))
