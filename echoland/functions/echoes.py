"""Features of a single LiDAR return: its position in the laser pulse and its spectral indices."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Added to every index's denominator, so that black pixels evaluate to 0.
BAND_OFFSET = 0.001

# Index thresholds above which a return is likely vegetation or water.
VEGETATION_NDVI = 0.2
WATER_NDWI = 0.2


def return_columns() -> dict[str, Column]:
    """Build the return_ratio, is_single_return and is_last_return columns.

    Pulses produce multiple returns in foliage but rarely on roofs. If numberofreturns is 0 or
    null, return_ratio and is_last_return are both 0.
    """
    return_number = F.col("returnnumber")
    num_returns = F.col("numberofreturns")
    has_returns = num_returns != 0
    return {
        "return_ratio": F.when(has_returns, return_number / num_returns).otherwise(0.0),
        "is_single_return": (num_returns == 1).cast("int"),
        "is_last_return": F.when(
            has_returns, (return_number == num_returns).cast("int")
        ).otherwise(0),
    }


def spectral_columns() -> dict[str, Column]:
    """Build the ndvi (vegetation), green_red_ratio and ndwi (water) columns.

    Bands are cast to double first, because the sum of two 16-bit bands can overflow.
    """
    red, green, infrared = (
        F.col(band).cast("double") for band in ("red", "green", "infrared")
    )
    return {
        "ndvi": _normalised_difference(infrared, red),
        "green_red_ratio": F.try_divide(green, red + BAND_OFFSET),
        "ndwi": _normalised_difference(green, infrared),
    }


def _normalised_difference(band_a: Column, band_b: Column) -> Column:
    return F.try_divide(band_a - band_b, band_a + band_b + BAND_OFFSET)
