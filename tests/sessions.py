"""Builders for timing test rows. All time arguments are in seconds of session time."""

from datetime import datetime, timedelta

CAR = {"season": 2023, "round": 1, "session_type": "FP2", "driver_number": "7"}
SESSION_START = datetime(2023, 3, 12, 2, 0)


def to_micros(seconds: float | None) -> int | None:
    return None if seconds is None else round(seconds * 1_000_000)


def make_event(**columns) -> dict:
    """Build an ``event_schedule`` row."""
    return {"season": 2023, "round": 1, "is_testing": False} | columns


def make_lap(
    number: int,
    start: float | None,
    end: float | None,
    seconds: float | None = 90,
    **columns,
) -> dict:
    """Build a ``session_laps`` row for a clean lap."""
    times = {
        "lap_start_us": to_micros(start),
        "lap_end_us": to_micros(end),
        "lap_time_us": to_micros(seconds),
    }
    defaults = {
        "lap_number": number,
        "driver_code": "ANA",
        "track_status": "1",
        "received_at": SESSION_START,
    }
    return CAR | times | defaults | columns


def make_stint(count: int, **columns) -> list[dict]:
    """Build ``count`` consecutive clean laps, each spanning 100 seconds of session time."""
    return [
        make_lap(number, 100 * number, 100 * number + 100, **columns)
        for number in range(1, count + 1)
    ]


def sample(
    at: float,
    speed: float | None = 100,
    throttle: float | None = 50,
    brake=False,
    **columns,
) -> dict:
    """Build a ``car_samples`` row."""
    times = {
        "session_time_us": to_micros(at),
        "sampled_at": SESSION_START + timedelta(seconds=at),
    }
    return (
        CAR | times | {"speed": speed, "throttle": throttle, "brake": brake} | columns
    )


def make_weather_reading(at: float, **columns) -> dict:
    """Build a ``weather_readings`` row."""
    return CAR | {"time_us": to_micros(at)} | columns
