from lapforge.plans.timing.track_map import build_track_maps
from tests.sessions import sample
from tests.support import assert_rows, table


def test_floors_cell_coordinates_deduplicates_samples_and_breaks_ties_by_lowest_value(
    spark,
):
    coords = {"x": -1.0, "y": 500.0}
    rows = [
        *[sample(1, 100, 10, True, n_gear=7, z=4.0, **coords)] * 3,
        sample(2, 300, None, None, **coords),
        sample(1, 200 - 1e-10, 50, False, n_gear=3, driver_number="10", **coords),
        sample(3, 0, **coords),
        sample(4, 90, x=499.9),
        sample(5, 90, None, None, x=499.9, y=0.0),
    ]
    assert_rows(
        build_track_maps(table(spark, "car_samples", rows)).drop(
            "season", "round", "session_type"
        ),
        [
            (-1, 1, 3, 2, 200.0, 30.0, 0.5, 4.0, 3, "10"),
            (0, 0, 1, 1, 90.0, None, None, None, None, "7"),
        ],
    )
