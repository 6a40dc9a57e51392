"""Quality bands as column expressions.

Bands are tested in order and upper bounds are inclusive. A null value falls
into ``Sin Datos`` for the reading and week classes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_DATA = "Sin Datos"

# PM2.5 reading class: upper bound (µg/m³) and label.
PM25_BANDS = ((5, "Excelente"), (10, "Buena"), (15, "Moderada"), (25, "Pobre"), (35, "Muy Pobre"))
PM25_ABOVE = "Peligrosa"

# NO2 reading class: upper bound (µg/m³) and label.
NO2_BANDS = ((10, "Excelente"), (25, "Buena"), (40, "Moderada"), (50, "Pobre"))
NO2_ABOVE = "Peligrosa"

# Week class from the unrounded weekly PM2.5 mean.
WEEK_BANDS = ((10, "Semana Buena"), (15, "Semana Moderada"), (25, "Semana Pobre"))
WEEK_ABOVE = "Semana Muy Contaminada"

# Zone class from the overall pollution rank (1 = most polluted).
ZONE_BANDS = ((3, "Zona Muy Contaminada"), (7, "Zona Contaminada"), (12, "Zona Moderada"))
ZONE_ABOVE = "Zona Limpia"


def banded(value: Column, bands, above: str, null_label: str | None = NO_DATA) -> Column:
    """Label of the first band whose inclusive upper bound holds ``value``."""
    expr = F.when(value.isNull(), F.lit(null_label))
    for bound, label in bands:
        expr = expr.when(value <= F.lit(bound), F.lit(label))
    return expr.otherwise(F.lit(above))


def pm25_class(c: Column) -> Column:
    return banded(c, PM25_BANDS, PM25_ABOVE)


def no2_class(c: Column) -> Column:
    return banded(c, NO2_BANDS, NO2_ABOVE)


def week_class(c: Column) -> Column:
    return banded(c, WEEK_BANDS, WEEK_ABOVE)


def zone_class(c: Column) -> Column:
    return banded(c, ZONE_BANDS, ZONE_ABOVE, null_label=None)


def level_against(value: Column, limit: Column, tolerance: float = 1e-6) -> Column:
    """Grade a value against a limit: below, at_limit or exceeded.

    No value gives ``no_data`` and no limit gives ``no_threshold``.
    """
    return (
        F.when(value.isNull(), F.lit("no_data"))
        .when(limit.isNull(), F.lit("no_threshold"))
        .when(value < limit - F.lit(tolerance), F.lit("below"))
        .when(F.abs(value - limit) <= F.lit(tolerance), F.lit("at_limit"))
        .otherwise(F.lit("exceeded"))
    )
