"""Column names, labels and declared schemas of the raw, silver and gold tables."""

from collections.abc import Iterable

UNKNOWN_BOROUGH = "UNKNOWN"
NO_HOLIDAY = "Non-Holiday"
UNKNOWN_WEATHER = "Unknown"

INJURED = "number_of_persons_injured"
KILLED = "number_of_persons_killed"

# The eight casualty counts of a crash report.
METRICS = (
    INJURED,
    KILLED,
    "number_of_pedestrians_injured",
    "number_of_pedestrians_killed",
    "number_of_cyclist_injured",
    "number_of_cyclist_killed",
    "number_of_motorist_injured",
    "number_of_motorist_killed",
)

# The fields of a crash report that silver keeps by default.
COLLISION_FIELDS = (
    "crash_date",
    "crash_time",
    "borough",
    "zip_code",
    *METRICS,
    "contributing_factor_vehicle_1",
)

FACTORS = tuple(f"contributing_factor_vehicle_{n}" for n in range(1, 6))
VEHICLE_TYPES = tuple(f"vehicle_type_code_{n}" for n in range(1, 6))

# The holiday tags that set each impact flag.
IMPACT_TAGS = {
    "high_impact_holiday": ("Public", "Bank"),
    "partial_impact_holiday": ("School", "Authorities"),
    "low_impact_holiday": ("Optional", "Observance"),
}

WEATHER_FLAGS = ("has_rain", "has_snow", "is_foggy")
MONTH_KEYS = ("year", "month")
AREA_DAY_KEYS = ("date", "borough", "zip_code", "is_weekend")
GOLD_KEYS = (
    *AREA_DAY_KEYS,
    "holiday_name",
    *IMPACT_TAGS,
    *WEATHER_FLAGS,
    "max_temp",
    "min_temp",
)


def export_header(column: str) -> str:
    """Convert a column name to its header in a crash export file."""
    return column.upper().replace("_", " ")


def _ddl_fields(names: Iterable[str], data_type: str) -> list[str]:
    return [f"`{name}` {data_type}" for name in names]


def _ddl(*fields: str) -> str:
    return ", ".join(fields)


RAW_COLLISIONS = _ddl(
    "collision_id bigint",
    *_ddl_fields(COLLISION_FIELDS, "string"),
    "latitude double, longitude double",
    "on_street_name string, cross_street_name string, off_street_name string",
    *_ddl_fields(FACTORS[1:] + VEHICLE_TYPES, "string"),
    "published_at timestamp_ntz",
)

RAW_UPDATES = _ddl(
    "update_id bigint, collision_id bigint, change_type string, updated_at timestamp_ntz",
    *_ddl_fields(COLLISION_FIELDS, "string"),
)

RAW_EXPORTS = "fetch_id bigint, file_name string, fetched_at timestamp_ntz, completed boolean, content string"

RAW_HOLIDAYS = "date string, local_name string, name string, types array<string>"

RAW_RESPONSES = "request_path string, country_code string, feed_year int, http_status int, body string"

RAW_WEATHER = _ddl(
    "station string, date string, latitude double, longitude double, name string",
    *_ddl_fields(
        ("prcp", "prcp_attributes", "snow", "tmax", "tmin", "wt01", "wt02"), "string"
    ),
)

# Maps each raw table in a data directory to the schema of the columns used from it.
RAW_TABLES = {
    "collisions_raw": RAW_COLLISIONS,
    "collision_updates": RAW_UPDATES,
    "collision_exports": RAW_EXPORTS,
    "holidays_raw": RAW_HOLIDAYS,
    "holiday_responses": RAW_RESPONSES,
    "weather_raw": RAW_WEATHER,
    "station_weather": RAW_WEATHER,
}

HOLIDAY_RECORD = _ddl(
    "date string, localName string, name string, countryCode string, fixed boolean, global boolean",
    "counties array<string>, launchYear int, types array<string>",
)

SILVER_COLLISIONS = _ddl(
    *[f"{name} {'int' if name in METRICS else 'string'}" for name in COLLISION_FIELDS],
    "date date, is_weekend boolean, year int, month int",
)

REPORT_VERSIONS = _ddl(
    "collision_id bigint, update_id bigint, version_at timestamp_ntz, is_deleted boolean",
    SILVER_COLLISIONS,
)

SILVER_HOLIDAYS = (
    "date date, holiday_name string, types array<string>, year int, month int"
)

SILVER_WEATHER = _ddl(
    "date date, temp_max_c double, temp_min_c double, precipitation_mm double, snow_mm double",
    "is_foggy boolean, has_rain boolean, has_snow boolean, year int, month int",
)


def gold_input_schema(metrics: Iterable[str] = METRICS) -> str:
    """Return the DDL schema of the silver crash columns used to build gold."""
    return _ddl(
        "date date, borough string, zip_code string, is_weekend boolean",
        *_ddl_fields(metrics, "int"),
        "year int, month int",
    )


def gold_schema(metrics: Iterable[str] = METRICS) -> str:
    """Return the DDL schema of the gold daily table: grouping keys, crash count and one sum per metric."""
    return _ddl(
        "date date, borough string, zip_code string, is_weekend boolean, holiday_name string",
        *_ddl_fields([*IMPACT_TAGS, *WEATHER_FLAGS], "boolean"),
        "max_temp double, min_temp double",
        *_ddl_fields(["total_accidents", *metrics], "bigint"),
    )
