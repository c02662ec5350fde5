"""Column -> Column functions: parsers of delivered text, weather classifiers and
wall-clock time arithmetic.  All are built-in Spark expressions, so they run in
generated code on the executors."""

from flightwx.functions.parsing import (
    clock_minutes, is_valid_clock, number_to_bool, parse_local_datetime, parse_us_date,
    round_half_away,
)
from flightwx.functions.timecalc import add_minutes, combine_date_time, whole_minutes_between
from flightwx.functions.weather import flag_code, keyword_flag, threshold_flag

__all__ = [
    "add_minutes", "clock_minutes", "combine_date_time", "flag_code", "is_valid_clock",
    "keyword_flag", "number_to_bool", "parse_local_datetime", "parse_us_date",
    "round_half_away", "threshold_flag", "whole_minutes_between",
]
