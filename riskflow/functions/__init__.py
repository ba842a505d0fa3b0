"""Column expressions shared by the operators: parsing, keyed draws, hashing, time."""

from riskflow.functions.draws import standard_normal, uniform
from riskflow.functions.hashing import change_hash
from riskflow.functions.text import parse_money, parse_number, parse_two_digit_year_date
from riskflow.functions.time import as_of_millis, as_timestamp, epoch_ms_to_utc_date, text_to_epoch_ms

__all__ = [
    "as_of_millis",
    "as_timestamp",
    "change_hash",
    "epoch_ms_to_utc_date",
    "parse_money",
    "parse_number",
    "parse_two_digit_year_date",
    "standard_normal",
    "text_to_epoch_ms",
    "uniform",
]
