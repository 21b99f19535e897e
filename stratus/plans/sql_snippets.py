"""Shared fragments of the DuckDB statements that check the Spark plans."""

# UTC time named by exported text 'YYYY-MM-DD HH:MM:SS', else NULL.
PARSED_TIME = (
    "CASE WHEN regexp_full_match(datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END"
)


def local_time(time_col: str = "time", zone_col: str = "timezone") -> str:
    """Wall-clock time of a UTC timestamp in a zone."""
    return f"timezone({zone_col}, timezone('UTC', {time_col}))"


def great_circle_km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Distance of two places along the surface of a sphere of radius 6371 km."""
    return (
        f"2 * 6371.0 * asin(sqrt(least(1.0, sin(radians({lat2} - {lat1}) / 2) ** 2 "
        f"+ cos(radians({lat1})) * cos(radians({lat2})) * sin(radians({lon2} - {lon1}) / 2) ** 2)))"
    )
