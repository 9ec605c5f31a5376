"""Strict parsers for logger and forecast text fields. Invalid input returns null instead of raising.

Spark's casts are lenient: they accept ``NaN``, ``1d``, hexadecimal numbers and a seconds value of 60. Each parser
therefore validates the format with a regex and uses the cast only for conversion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing spaces are allowed in logger fields, but not in the hour of a submitted forecast.
_DAY_FIRST_DATE = r"\A *[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4} *\z"
_TIME_OF_DAY = r"\A *(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9] *\z"
_DECIMAL_NUMBER = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_WHOLE_HOUR = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):00:00\z"


def _to_year_first_date(text: Column) -> Column:
    day, day_and_month, year = (
        F.substring_index(F.trim(text), "/", count) for count in (1, 2, -1)
    )
    month = F.substring_index(day_and_month, "/", -1)
    return F.when(text.rlike(_DAY_FIRST_DATE), F.concat_ws("-", year, month, day))


def parse_date(text: Column) -> Column:
    """Parse a valid day/month/year date with a four-digit year. Zero-padding of day and month is optional."""
    return _to_year_first_date(text).try_cast("date")


def is_time_of_day(text: Column) -> Column:
    """Check for hour:minute:second up to 23:59:59, with optional zero-padding. Returns false for null."""
    return F.coalesce(text.rlike(_TIME_OF_DAY), F.lit(False))


def parse_timestamp(date_text: Column, time_text: Column) -> Column:
    """Parse a day-first date and a time of day into a ``timestamp_ntz``."""
    iso_text = F.concat(_to_year_first_date(date_text), F.lit(" "), F.trim(time_text))
    return F.when(is_time_of_day(time_text), iso_text.try_cast("timestamp_ntz"))


def parse_measure(text: Column) -> Column:
    """Parse a finite decimal number with an optional sign, decimal point and exponent."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_NUMBER) & (F.abs(number) < float("inf")), number)


def parse_hour(text: Column) -> Column:
    """Parse a valid timestamp in the exact format ``YYYY-MM-DD HH:00:00``."""
    return F.when(text.rlike(_WHOLE_HOUR), text.try_cast("timestamp_ntz"))
