"""Scalar ``Column`` functions: time parsing and rounding, tag names, numbers."""

from plantflux.functions.numeric import coerce_numeric, good_value, is_finite, nan_to_null
from plantflux.functions.tagfuncs import (is_blank, not_blank, path_server, path_tag, qualify_tag,
                                          remove_backslashes, strip_all, tag_leaf, trim_tag, wildcard_regex)
from plantflux.functions.timefuncs import (export_cutoff, from_micros, instant_micros, interval_micros, micros,
                                           parse_instant_text, round_to_second, to_datetime, to_utc,
                                           truncate_to_second, ts_lit)

__all__ = [
    "good_value", "is_finite", "nan_to_null", "is_blank", "not_blank", "path_server", "path_tag",
    "qualify_tag", "remove_backslashes", "strip_all", "tag_leaf", "trim_tag", "wildcard_regex", "export_cutoff",
    "from_micros", "instant_micros", "interval_micros", "micros", "parse_instant_text", "round_to_second",
    "to_datetime", "to_utc", "truncate_to_second", "ts_lit",
]
