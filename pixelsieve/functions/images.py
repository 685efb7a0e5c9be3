"""Column rules over the image struct (origin, height, width, nChannels, mode, data)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pixelsieve.functions.paths import label_from_path

SUPPORTED_CHANNELS = (1, 3, 4)
# OpenCV type codes the image source stores per channel count.
MODE_BY_CHANNELS = {1: 0, 3: 16, 4: 24}

NO_DATA = "no_data"
BAD_DIMENSIONS = "bad_dimensions"
SIZE_MISMATCH = "size_mismatch"
UNSUPPORTED_CHANNELS = "unsupported_channels"
UNKNOWN_LABEL = "unknown_label"


def pixel_count(h: Column, w: Column, c: Column) -> Column:
    """h·w·c as an exact decimal, so large dimensions cannot overflow."""
    d = "decimal(12,0)"
    return h.cast(d) * w.cast(d) * c.cast(d)


def reject_reason(h: Column, w: Column, c: Column, data: Column) -> Column:
    """First reason an image cannot become a pixel array, NULL when it can."""
    product = pixel_count(h, w, c)
    return (F.when(data.isNull(), F.lit(NO_DATA))
            .when(h.isNull() | w.isNull() | c.isNull() | (product <= 0), F.lit(BAD_DIMENSIONS))
            .when(F.octet_length(data).cast("decimal(38,0)") != product, F.lit(SIZE_MISMATCH))
            .when((c == 2) | (c > 4), F.lit(UNSUPPORTED_CHANNELS)))


def image_reject_reason(image: str = "image") -> Column:
    i = F.col(image)
    return reject_reason(i["height"], i["width"], i["nChannels"], i["data"])


def quarantine_reason(image: str = "image") -> Column:
    """Pixel reasons first, then an unknown (-1) path label."""
    label = label_from_path(F.col(image)["origin"])
    return F.coalesce(image_reject_reason(image),
                      F.when(label == -1, F.lit(UNKNOWN_LABEL)))


def is_valid_image(image: str = "image") -> Column:
    """Pixels usable: no reject reason and a channel count of 1, 3 or 4."""
    i = F.col(image)
    return image_reject_reason(image).isNull() & i["nChannels"].isin(*SUPPORTED_CHANNELS)


def is_image_shaped(image: str = "image") -> Column:
    """Valid and with positive height and width, so the buffer reshapes to h×w×c.

    A buffer can match h·w·c with two negative dimensions; such a row is
    valid as bytes but cannot be treated as a picture.
    """
    i = F.col(image)
    return is_valid_image(image) & (i["height"] > 0) & (i["width"] > 0)
