"""Geometry on a spherical Earth. Coordinates are in degrees."""

EARTH_RADIUS_KM = 6371


def is_valid_coordinate(lat: str, lon: str) -> str:
    """Check whether both coordinates are non-null and within range."""
    return f"({lat} >= -90 AND {lat} <= 90 AND {lon} >= -180 AND {lon} <= 180)"


def haversine_km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Compute the great-circle distance; null if any coordinate is null."""
    hav = (
        f"(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2}))"
        f" * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))"
    )
    # Rounding error can push the haversine slightly outside [0, 1], where sqrt would return NaN.
    return f"({2 * EARTH_RADIUS_KM} * atan2(sqrt(abs({hav})), sqrt(abs(1 - {hav}))))"


def to_cartesian_km(lat: str, lon: str) -> dict[str, str]:
    """Convert to Earth-centred x, y and z, avoiding discontinuities at the date line and poles."""
    xy_radius = f"{EARTH_RADIUS_KM} * cos(radians({lat}))"
    return {
        "x": f"({xy_radius} * cos(radians({lon})))",
        "y": f"({xy_radius} * sin(radians({lon})))",
        "z": f"({EARTH_RADIUS_KM} * sin(radians({lat})))",
    }


def to_lat_lon(x: str, y: str, z: str) -> dict[str, str]:
    """Project a Cartesian point onto the surface and return its latitude and longitude."""
    return {
        "lat": f"degrees(atan2({z}, hypot({x}, {y})))",
        "lon": f"degrees(atan2({y}, {x}))",
    }


def heading_vector(lat: str, lon: str, heading: str) -> dict[str, str]:
    """Return the Cartesian unit vector for a heading (clockwise from north) at a position."""
    north = f"cos(radians({heading}))"
    east = f"sin(radians({heading}))"
    inward = f"{north} * sin(radians({lat}))"
    return {
        "x": f"(-{inward} * cos(radians({lon})) - {east} * sin(radians({lon})))",
        "y": f"(-{inward} * sin(radians({lon})) + {east} * cos(radians({lon})))",
        "z": f"({north} * cos(radians({lat})))",
    }


def wrap_heading(degrees: str) -> str:
    """Normalise a decimal heading to the range [0, 360)."""
    return f"cast(pmod({degrees}, 360) AS decimal(19,4))"
