"""Scalar Column expressions: text folding, street types, codes, ids, parcels, projection."""

from adresko.functions.geo import gps_reason, gps_valid, is_finite, to_lambert93
from adresko.functions.text import (
    clean_text,
    department_code,
    digits_to_int,
    flag_to_bool,
    fold_text,
    parcel_ids,
    parse_address_id,
    plain_number_to_double,
    street_key,
    street_type,
    street_type_of_folded,
    trim_ws,
)

__all__ = [
    "clean_text",
    "department_code",
    "digits_to_int",
    "flag_to_bool",
    "fold_text",
    "gps_reason",
    "gps_valid",
    "is_finite",
    "parcel_ids",
    "parse_address_id",
    "plain_number_to_double",
    "street_key",
    "street_type",
    "street_type_of_folded",
    "to_lambert93",
    "trim_ws",
]
