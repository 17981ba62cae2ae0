"""Column expressions shared by the operators: JSON images, event ids, offset text."""
from tidelog.functions.images import (
    canonical_json,
    image_field,
    json_map,
    normalize_image,
    row_image,
    row_key,
)
from tidelog.functions.time import format_offset, offset_status, parse_offset

__all__ = [
    "canonical_json",
    "format_offset",
    "image_field",
    "json_map",
    "normalize_image",
    "offset_status",
    "parse_offset",
    "row_image",
    "row_key",
]
