import random

from skyfence.operators.ranking import global_row_number


def test_global_row_number_matches_a_sort(spark):
    rng = random.Random(11)
    rows = [(rng.randrange(0, 50), i) for i in range(5_000)]
    df = spark.createDataFrame(rows, "k long, i long").repartition(13)
    got = global_row_number(df, ["k", "i"], "n", partitions=7).collect()
    expected = {key: n for n, key in enumerate(sorted(rows), start=1)}
    assert len(got) == len(rows)
    assert all(expected[(r.k, r.i)] == r.n for r in got)
