"""Column expressions shared by the ratecast jobs; all run inside Spark's code generation."""

from ratecast.functions.dates import (day_first_date, epoch_ns_to_date, month_name_date,
                                      utc_midnight_micros)
from ratecast.functions.labels import direction_three_way, direction_two_way
from ratecast.functions.numbers import nan_to_null, plain_number, rate_value, signed_change
from ratecast.functions.text import collapse_spaces, decode_html_entities, sql_safe_name, sql_safe_names
from ratecast.functions.display import percent_text, round_half_even

__all__ = [
    "day_first_date", "epoch_ns_to_date", "month_name_date", "utc_midnight_micros",
    "direction_three_way", "direction_two_way",
    "nan_to_null", "plain_number", "rate_value", "signed_change",
    "collapse_spaces", "decode_html_entities", "sql_safe_name", "sql_safe_names",
    "percent_text", "round_half_even",
]
