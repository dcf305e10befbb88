"""Silent turnstiles, with readings that arrive in any order."""

import random
from datetime import datetime, timedelta

from citypulse.streaming.silences import SilenceLog, turnstile_silences_stream
from row_checks import assert_same_rows, rows_of

READINGS = (
    "ca string, unit string, scp string, date string, time string, entries bigint, exits bigint, "
    "description string, station string, linename string, division string"
)


def expected(readings):
    """Silences by device, from readings ``(device, time, counter)`` taken at once."""
    latest, found = max(t for _, t, _ in readings), []
    for device in {d for d, _, _ in readings}:
        rows = sorted((t, v) for d, t, v in readings if d == device)
        for (since, before), (resumed, value) in zip(rows, rows[1:]):
            if resumed - since >= timedelta(days=1):
                found.append(("A", device, "00", since, resumed, (resumed - since).total_seconds() / 3600, value - before))
        if latest - rows[-1][0] >= timedelta(days=1):
            found.append(("A", device, "00", rows[-1][0], None, (latest - rows[-1][0]).total_seconds() / 3600, None))
    return found


def test_late_readings_correct_earlier_reports(spark, tmp_path):
    rng = random.Random(4)
    readings = []
    for device in ("R1", "R2", "R3"):
        time, total = datetime(2020, 1, 20), 5000
        for _ in range(60):
            time += timedelta(hours=rng.choice([4, 4, 4, 4, 23, 24, 70, 900]))
            total += rng.choice([0, 40, 300, 9000, -200])
            readings.append((device, time, total))
    readings.append(readings[3])  # an exact repeat
    rng.shuffle(readings)
    known = []
    for number in range(4):
        known += readings[number::4]
        rows = [("A", d, "00", f"{t:%m/%d/%Y}", f"{t:%H:%M:%S}", v, v, "REGULAR", "S", "L", "IRT") for d, t, v in readings[number::4]]
        log = SilenceLog(spark, str(tmp_path / "log"))  # a restart before each load
        assert log.apply(f"load-{number}", spark.createDataFrame(rows, READINGS))
        assert not log.apply(f"load-{number}", spark.createDataFrame(rows, READINGS))
        assert_same_rows(rows_of(log.silences()), expected(known))


def test_stream_resumes(spark, tables, tmp_path):
    first = rows_of(turnstile_silences_stream(spark, tables, str(tmp_path / "out")))
    assert_same_rows(rows_of(turnstile_silences_stream(spark, tables, str(tmp_path / "out"))), first)
    assert first
