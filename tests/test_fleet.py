"""State functions serve many drones in one call."""

import numpy as np
import pandas as pd
import pyarrow as pa

from skyfence.streaming import approach, fleet


class State:
    """Stands in for Spark's group state."""

    exists = hasTimedOut = False

    def update(self, value):
        self.get, self.exists = value, True

    def getCurrentWatermarkMs(self):
        return 0

    def setTimeoutTimestamp(self, time):
        self.timeout = time


def _rows(dtype, *rows):
    return iter([pd.DataFrame(np.array(list(rows), dtype))])


def test_one_call_finds_the_moves_of_each_drone():
    dtype, state = approach._REPORT, State()
    list(approach._moves((0,), _rows(dtype, (1, 1, 10, 0, 0, 5), (2, 2, 10, 0, 0, 5)), state))
    (found,) = approach._moves((0,), _rows(dtype, (2, 3, 10, 1, 1, 5), (1, 4, 30, 0, 0, 5), (1, 5, 20, 0, 0, 5), (2, 6, 11, 0, 0, 5)), state)
    assert found[["drone_id", "prev_us", "event_us"]].values.tolist() == [[1, 10, 30], [2, 10, 11]]


def test_results_leave_in_short_arrays():
    found = pd.DataFrame({"drone_id": range(1000), "lon": 0.5})
    rows = fleet.in_short_arrays(found)
    assert max(map(len, rows.drone_id)) <= 64
    assert np.concatenate(rows.drone_id).tolist() == list(range(1000)) and sum(map(len, rows.lon)) == 1000


def test_reports_of_a_part_enter_together():
    times = [None, *range(1, 1000)]
    reports = pa.RecordBatch.from_pydict({"received_us": times, "lon": [t / 2 for t in range(1000)], "_part": pa.array([t % 2 for t in range(1000)], "int32")})
    (packed,) = fleet._pack(iter([reports]))
    assert packed["_part"].to_pylist() == [0] * 8 + [1] * 8
    received = np.frombuffer(b"".join(packed["received_us"].to_pylist()), "i8").tolist()
    assert received == [np.iinfo("i8").min, *range(2, 1000, 2), *range(1, 1000, 2)]
    assert np.frombuffer(b"".join(packed["lon"].to_pylist()), "f8").tolist() == [t / 2 for t in [*range(0, 1000, 2), *range(1, 1000, 2)]]
