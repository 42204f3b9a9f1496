"""Business constants shared by every job.

Each value can be overridden per call; these are the defaults the retail chain uses.
"""

from __future__ import annotations

import datetime as dt

# Local business time is a fixed offset from UTC; a business day starts at 16:00 UTC.
LOCAL_OFFSET_HOURS = 8

# Only completed orders count.
COMPLETED_STATUS = "20"

# Store codes whose orders never count (a test/head-office till).
EXCLUDED_SHOP_CODES = ("TWI000",)

# First business date of the history; a full sync starts here.
SYNC_EPOCH = dt.date(2026, 1, 1)

# Display labels of the store type codes held in shop_config.digital:
# '0' is a regular store, '1' a digital store; other codes are shown as they are.
STORE_TYPE_LABELS = {"0": "一般店", "1": "數位店"}

# Colours of the ten member-mix bands, band 0 (below 10 %) to band 9 (90 % and above).
MIX_BAND_COLORS = (
    "#ffffff", "#3d0099", "#0033cc", "#0088ee", "#00ccbb",
    "#22dd55", "#aaee00", "#ffcc00", "#ff6600", "#ff1111",
)

# Legend labels of the bands: "0 – 10%", "10 – 20%", ..., "90 – 100%" (en dash).
MIX_BAND_LABELS = tuple(f"{10 * b} – {10 * (b + 1)}%" for b in range(10))

ALL_BANDS = tuple(range(10))

# Map markers: daily sales divided by this give the radius, clamped to [min, max].
MARKER_SALES_PER_UNIT = 15000.0
MARKER_MIN_RADIUS = 6.0
MARKER_MAX_RADIUS = 20.0

# Default heat-map grid cell, in degrees.
DEFAULT_HEAT_CELL_DEG = 0.05

# Nightly sync runs at this local hour.
NIGHTLY_RUN_LOCAL_HOUR = 1

# Reporting period the scheduled reports cover by default: the first half of 2026.
REPORT_START = dt.date(2026, 1, 1)
REPORT_END = dt.date(2026, 6, 30)

# Timestamp of a scheduled run after the period closes (01:00 local on 2026-07-01).
REPORT_RUN_AT = dt.datetime(2026, 6, 30, 17, 0, 0)

# The chain's flagship store, used as the default of single-store lookups.
FLAGSHIP_STORE = "TWI001"
