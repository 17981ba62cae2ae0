"""JSON row images.

Images are stored as JSON text so that one log can hold rows of every table and
still work with distinct, joins and set operations (which reject VARIANT and MAP
columns). They are parsed at the point of use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# to_json options for row images: keep NULL fields, write instants as RFC 3339 UTC
# with microseconds (the defaults drop NULLs and cut times to milliseconds).
IMAGE_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
    "dateFormat": "yyyy-MM-dd",
    "timeZone": "UTC",
}

# to_json options for messages: absent images are omitted, times as above.
MESSAGE_JSON_OPTIONS = {
    "ignoreNullFields": "true",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
    "dateFormat": "yyyy-MM-dd",
    "timeZone": "UTC",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def row_image(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """One JSON object per row with a key for every column, NULLs kept."""
    names = list(columns) if columns is not None else df.columns
    return F.to_json(F.struct(*[F.col(f"`{n}`") for n in names]), IMAGE_JSON_OPTIONS)


def normalize_image(image: Column | str) -> Column:
    """NULL for an absent image: NULL, the empty text or exactly ``null``; any other
    text, ``{}`` included, is kept as it is."""
    c = _col(image)
    return F.when(~c.isin("", "null"), c)


def image_field(image: Column | str, field: str) -> Column:
    """Text of a top-level image field (JSON strings unquoted, others as JSON)."""
    return F.get_json_object(_col(image), f"$.{field}")


def row_key(after: Column | str = "after_data", before: Column | str = "before_data",
            field: str = "id") -> Column:
    """The row key of a change: the key field of the after image, else of the before
    image, as BIGINT (NULL when neither holds an integer)."""
    text = F.coalesce(image_field(after, field), image_field(before, field))
    return text.try_cast("bigint")


def json_map(image: Column | str) -> Column:
    """An image as ``map<string, variant>``: one entry per top-level field."""
    return F.from_json(_col(image), "map<string,variant>")


# A JSON string, kept as it is, or the ``.0`` that ends a whole number written with a point or an exponent.
_STRING_OR_POINT_ZERO = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|(?<=[0-9])\.0(?![0-9E])'


def canonical_json(value: Column) -> Column:
    """Canonical JSON text of a VARIANT value: keys sorted, numbers normalised
    (1, 1.0 and 10e-1 agree), compact spacing. JSON null gives ``null``; SQL NULL stays
    NULL."""
    return F.regexp_replace(F.to_json(value), _STRING_OR_POINT_ZERO, "$1")


def canonical_image(image: Column | str) -> Column:
    """Canonical JSON text of an image, for comparing images as JSON values."""
    return canonical_json(F.try_parse_json(_col(image)))
