"""Column functions: pure expressions that stay inside whole-stage code generation."""

from storecast.functions.dates import format_date, parse_business_date, parse_us_date
from storecast.functions.errors import abs_pct_error, squared_error
from storecast.functions.platforms import LISTED_PLATFORMS, platform_rank
from storecast.functions.text import format_percent, format_usd, label

__all__ = [
    "LISTED_PLATFORMS",
    "abs_pct_error",
    "format_date",
    "format_percent",
    "format_usd",
    "label",
    "parse_business_date",
    "parse_us_date",
    "platform_rank",
    "squared_error",
]
