"""Join keys and location codes for addresses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The registry stores municipalities and countries in a single code list.
MIN_COUNTRY_CODE = 5000
DOMESTIC_COUNTRY_CODE = 6030


def address_key(postcode: Column, house_number: Column, suffix: Column) -> Column:
    """Build the join key ``postcode&house_number&suffix`` with spaces removed; null if the postcode is missing."""
    parts = [
        F.coalesce(part.cast("string"), F.lit(""))
        for part in (postcode, house_number, suffix)
    ]
    return F.when(
        F.trim(postcode) != "", F.replace(F.concat_ws("&", *parts), F.lit(" "))
    )


def split_location_code(
    location_code: Column,
    postcode: Column,
    city: Column,
    domestic_country_code: int = DOMESTIC_COUNTRY_CODE,
    min_country_code: int = MIN_COUNTRY_CODE,
) -> Column:
    """Split a location code into ``country_code`` and ``municipality_code``, using 0 for unknown.

    An address without a code is treated as domestic if it has a postcode or a city.
    """
    code_or_zero = F.coalesce(location_code, F.lit(0))
    is_foreign = code_or_zero >= min_country_code
    has_location = (code_or_zero != 0) | F.coalesce(postcode, city).isNotNull()
    return F.struct(
        F.when(is_foreign, code_or_zero)
        .when(has_location, domestic_country_code)
        .otherwise(0)
        .alias("country_code"),
        F.when(is_foreign, 0).otherwise(code_or_zero).alias("municipality_code"),
    )
