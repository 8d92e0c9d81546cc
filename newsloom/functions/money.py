"""Parsing of currency amounts."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, regexp_extract, regexp_replace, struct, when

from newsloom.functions.arrays import bind
from newsloom.functions.text import to_ascii_digits

# The Thai words for "baht" and "million".
BAHT = "บาท"
MILLION = "ล้าน"

_DECIMAL = r"\d+(?:\.\d+)?"
_QUANTITY = f"{_DECIMAL}(?:{MILLION})?"


def money(text: Column) -> Column:
    """Parse text like $2.5 or 1,250 ล้านบาท into a (currency, amount) struct; nulls if invalid."""

    def parse(cleaned: Column) -> Column:
        usd_regex = rf"^\${_QUANTITY}\z"
        thb_regex = rf"^{_QUANTITY}{BAHT}\z"
        currency = when(cleaned.rlike(usd_regex), "USD").when(
            cleaned.rlike(thb_regex), "THB"
        )
        # Scientific notation scales before rounding to a double, so 1.1 million is exactly 1100000.
        exponent = when(cleaned.contains(MILLION), "e6").otherwise("")
        quantity = concat(regexp_extract(cleaned, _DECIMAL, 0), exponent).try_cast(
            "double"
        )
        amount = when(currency.isNotNull(), quantity)
        return struct(currency.alias("currency"), amount.alias("amount"))

    return bind(
        to_ascii_digits(regexp_replace(text, r"[\p{IsWhite_Space},]", "")), parse
    )
