"""Settings of the saved map that the ready-made jobs use by default."""

# The saved map view: one week of readings over a one-degree box of central Florida.
VIEW_START = "2026-03-22 00:00:00"
VIEW_END = "2026-03-29 00:00:00"
VIEW_BOUNDS = (-82.0, 28.0, -81.0, 29.0)  # west, south, east, north

# A viewport crossing the antimeridian, for the viewport filter.
PACIFIC_BOUNDS = (170.0, -20.0, -170.0, -10.0)

# Search-bar texts of the map.
SEARCH_TEXT = "NORTH gate Süd"
LAYER_SEARCH_TEXT = "North gate"

# Zoom levels and the per-tile cap of the history layer.
WKT_TILE_ZOOM = 12
HISTORY_ZOOM = 10
HISTORY_CAP = 100
PYRAMID_MAX_ZOOM = 12
FLEET_ZOOM = 8

# Per-sensor history length and the size of a search page.
RECENT_PER_SENSOR = 10
PAGE_SIZE = 10

# Hourly replay of the live map.
REFRESH_FIRST = "2026-03-22 01:00:00"
REFRESH_LAST = "2026-03-29 00:00:00"
REFRESH_STEP_SECONDS = 3600

# Move stamping: the fleet starts at this instant, one move every ten seconds.
MOVES_START = "2026-03-01 00:00:00"
MOVES_STEP_SECONDS = 10

# Log topic of readings and the index they are stored in.
READINGS_TOPIC = "sensor-data"
READINGS_INDEX = "sensor-data"

# A reading that reaches the log more than this many seconds after its event time is late.
LATE_AFTER_SECONDS = 3600

# A step faster than this is a jump no tracked vehicle can make.
MAX_SPEED_KMH = 300.0

# The log topic that battery messages arrive on.
STATUS_TOPIC = "device-status"

# Sensors listed for each recorded refresh by the dispatch search.
NEAREST = 10

# Ranges of days of the fleet activity report.
ACTIVE_RANGES = (7, 28)

# Zoom levels that daily tracks are thinned for.
TRACK_ZOOMS = (4, 8, 12)

# Common routes: the zoom of their tiles, and how many sensors must have travelled one.
ROUTE_ZOOM = 11
ROUTE_SENSORS = 3

# Gathering places: how near readings must be, and how many make a spot dense.
PLACE_REACH_M = 300.0
PLACE_READINGS = 5

# Readings before this day are thinned to one position per sensor and hour.
THIN_BEFORE = "2026-03-15"
