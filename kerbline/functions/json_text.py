"""Strict JSON validation. Spark's built-in parser ignores trailing content after a valid value."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_array_of_objects(payload: Column) -> Column:
    """Check whether a string is a single JSON array of objects with no trailing content."""
    objects = F.from_json(payload, "array<map<string,string>>", _STRICT_JSON_OPTIONS)
    # from_json ignores anything after the first value. To verify there is exactly one value, wrap the
    # payload in an array, followed by a sentinel that the payload cannot contain.
    sentinel = F.sha2(payload, 256)
    wrapped = F.from_json(
        F.format_string('[%s,"%s"]', payload, sentinel),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return (
        objects.isNotNull()
        & F.forall(objects, F.isnotnull)
        & F.get(wrapped, 1).eqNullSafe(sentinel)
    )


def is_object(payload: Column) -> Column:
    """Check whether a string is a single JSON object with no trailing content."""
    wrapped = F.format_string("[%s]", payload)
    return is_array_of_objects(wrapped) & F.json_array_length(wrapped).eqNullSafe(1)
