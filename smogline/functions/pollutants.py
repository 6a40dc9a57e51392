"""Pollutant vocabulary shared by every job.

The six measured pollutants, their display names and units, and the fixed
limits that the dashboards and the notifier grade against.
"""

from __future__ import annotations

# Measure columns in table order.
POLLUTANTS = ("so2", "no2", "o3", "co", "pm10", "pm25")

# Display name of each pollutant code.
DISPLAY = {"no2": "NO2", "pm10": "PM10", "pm25": "PM2.5", "so2": "SO2", "o3": "O3", "co": "CO"}

# Units: CO is reported in mg/m³, everything else in µg/m³.
UNIT = {"no2": "µg/m³", "pm10": "µg/m³", "pm25": "µg/m³", "so2": "µg/m³", "o3": "µg/m³", "co": "mg/m³"}

# Order in which alert items are emitted for one reading.
ITEM_ORDER = ("no2", "pm10", "pm25", "so2", "o3", "co")

# Order in which the main pollutant of an alert is chosen (first true flag wins).
MAIN_POLLUTANT_ORDER = ("no2", "pm25", "pm10", "so2", "o3", "co")

# Fixed limits used to grade the latest hour and to pick the cleanest stations (CO has none).
FIXED_LIMITS = {"no2": 25.0, "pm25": 15.0, "pm10": 45.0, "o3": 100.0, "so2": 40.0}

# Limits given to a station that has no learned limits yet.
DEFAULT_LIMITS = {"no2": 25.0, "pm25": 15.0, "pm10": 45.0, "o3": 100.0, "so2": 40.0, "co": 10.0}

# Order of the long-form rows of the latest-hour comparison.
LATEST_ORDER = ("pm25", "pm10", "no2", "o3", "so2")

# City recorded on merged readings and marts unless the caller names another.
DEFAULT_CITY = "Valencia"

# Zone in which dashboards show local time.
DEFAULT_ZONE = "Europe/Madrid"
