"""Player reports on small hand-made rows."""

from tryline.operators.players import same_day_double_appearances


def test_two_clubs_on_one_day(spark):
    rows = [
        ("p", "2024-01-01", "x", "m1"), ("p", "2024-01-01", "y", "m2"), ("p", "2024-01-01", "y", "m2"), ("p", "2024-01-02", "x", "m3"),
        ("q", "2024-01-01", "x", "m1"), ("q", "2024-01-01", None, "m2"), ("q", None, "y", "m2"),
        (None, "2024-01-01", "x", "m1"), (None, "2024-01-01", "z", None),
    ]
    found = same_day_double_appearances(spark.createDataFrame(rows, "player_id string, game_date string, team_id string, match_id string"))
    assert {tuple(r) for r in found.collect()} == {("p", "2024-01-01", 2, 2), (None, "2024-01-01", 2, 1)}
