"""Column expressions: all built from Spark's own functions, none a Python UDF."""

from geofleet.functions.geo import (
    geo_point,
    geo_text,
    geo_wkt,
    in_box,
    number_text,
    parse_geo_text,
    tile_x,
    tile_y,
)
from geofleet.functions.json import (
    encode_json,
    json_kind,
    json_value,
    object_fields,
    parse_payload,
    payload_text,
)
from geofleet.functions.time import event_timestamp, iso_text, utc_date

__all__ = [
    "encode_json",
    "event_timestamp",
    "geo_point",
    "geo_text",
    "geo_wkt",
    "in_box",
    "iso_text",
    "json_kind",
    "json_value",
    "number_text",
    "object_fields",
    "parse_geo_text",
    "parse_payload",
    "payload_text",
    "tile_x",
    "tile_y",
    "utc_date",
]
