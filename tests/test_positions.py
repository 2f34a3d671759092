"""Nearest traffic, the density map, latest positions and loaded history against plain computations."""

import math
import random

import pytest
from pyspark.sql import functions as F

from skytrace.operators import history
from skytrace.operators.density import smoothed_density
from skytrace.sources.tables import read_table
from skytrace.streaming.latest import aircraft_latest, upsert_latest


def km(a, b):
    lon, lat, lon2, lat2 = map(math.radians, (*a, *b))
    half = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(half)))


def test_density_keeps_the_weight_and_spreads_like_a_kernel(spark):
    points = [(179.9, 10.1, 3.0), (180.0, -0.1, 5.0), (0.1, 89.9, 7.0), (0.1, 90.0, 1.0), (0.3, 0.3, 2.0), (200.0, 0.0, 9.0)]
    cells = {(r.cell_lon, r.cell_lat): r for r in smoothed_density(
        spark.createDataFrame(points, "longitude double, latitude double, weight double"), cell=0.5, radius=2).collect()}
    expected, held = {}, {}
    for lon, lat, weight in points[:-1]:
        column, row = math.floor((-180 if lon == 180 else lon) / 0.5), min(math.floor(lat / 0.5), 179)
        held[column * 0.5, row * 0.5] = held.get((column * 0.5, row * 0.5), 0) + 1
        shares = {((column + dx + 360) % 720 - 360, row + dy): math.exp(-4.5 * (dx * dx + dy * dy) / 4)
                  for dx in range(-2, 3) for dy in range(-2, 3) if dx * dx + dy * dy <= 4 and -180 <= row + dy < 180}
        for (x, y), share in shares.items():
            expected[x * 0.5, y * 0.5] = expected.get((x * 0.5, y * 0.5), 0) + weight * share / sum(shares.values())
    assert {k: r.density for k, r in cells.items()} == pytest.approx(expected)
    assert {k: r.points for k, r in cells.items() if r.points} == held and sum(expected.values()) == pytest.approx(18)


def test_latest_positions_do_not_depend_on_batches(spark, tiny, tmp_path):
    messages = read_table(spark, tiny, "flight_messages")
    upsert_latest(spark, messages, f"{tmp_path}/whole")
    parts = [messages.where(F.pmod("offset", F.lit(3)) == k) for k in (2, 0, 1)]
    for part in [*parts, parts[0]]:
        upsert_latest(spark, part, f"{tmp_path}/parts")
    whole, parts = (sorted(map(str, aircraft_latest(spark, f"{tmp_path}/{t}").collect())) for t in ("whole", "parts"))
    assert whole == parts and whole
    assert aircraft_latest(spark, f"{tmp_path}/none").count() == 0


def test_polls_loaded_again_change_nothing(spark, tiny, tmp_path):
    polls = read_table(spark, tiny, "poll_snapshots").orderBy("snapshot_id").limit(12)
    again = polls.withColumn("snapshot_id", F.col("snapshot_id") + 10_000_000)

    def stored():
        return {layer: sorted(str(r) for r in rows.collect()) for layer, rows in history.backfill(spark, polls, str(tmp_path)).items()}

    first = stored()
    assert first["staging"] and all(first.values())
    history.backfill(spark, again.limit(5), str(tmp_path))
    kept = {layer: sorted(str(r) for r in read_table(spark, str(tmp_path), name).drop("day").collect()) for layer, name in history.TABLES.items()}
    assert {layer: len(rows) for layer, rows in kept.items()} == {layer: len(rows) for layer, rows in first.items()}
    assert stored() == first


def test_polls_of_a_day_share_files(spark, tmp_path):
    """Made-up polls of two days, and one without a time that lands again on another day."""
    def poll(number, time, landed):
        body = f'{{{time} "states": [["a{number}", "X", "Y", 1, 1, 2.5, 48.5, 1000, false, 100, 90, 0, null, 1000, "7000", false, 0]]}}'
        return number, landed, body

    polls = [poll(k, f'"time": {1_700_000_000 + k % 2 * 86_400 + k},', "2023-11-20 00:00:00") for k in range(40)]
    landed = [[*polls, poll(40, "", "2023-11-20 00:00:00")], [polls[3], poll(40, "", "2023-11-25 00:00:00")]]
    for rows in landed:
        frame = spark.createDataFrame(rows, "snapshot_id long, fetched_at string, body string").withColumn("fetched_at", F.to_timestamp("fetched_at"))
        written = history.backfill(spark, frame, str(tmp_path))
    assert {layer: rows.count() for layer, rows in written.items()} == dict.fromkeys(history.TABLES, 41)
    assert written["staging"].where("icao24 = 'a40'").first()["event_timestamp"] == 1_700_870_400
    assert all(len(rows.inputFiles()) <= 6 for rows in written.values())
