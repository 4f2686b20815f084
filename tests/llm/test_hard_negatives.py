"""Hard negatives and exact products against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tidewater.llm.hard_negatives import exact_products, hard_negatives


def test_products_are_exact_at_every_size():
    rng = np.random.default_rng(2)
    for high in (3, 256, 10 ** 6, 5 * 10 ** 7):
        a, b = rng.integers(-high, high + 1, (7, 150)), rng.integers(-high, high + 1, (9, 150))
        want = [[sum(int(x) * int(y) for x, y in zip(p, q)) for q in b] for p in a]
        assert exact_products(a.astype(float), b.astype(float)).tolist() == want


def brute_force(rows, stride):
    whole = {i: (np.floor(256 * np.array(v, dtype=np.float32).astype(float)), label) for i, v, label in rows}
    found = []
    for anchor in (i for i in whole if i % stride == 0):
        vector, label = whole[anchor]
        ranked = sorted((-int(vector @ v), i) for i, (v, _) in whole.items() if i != anchor)
        for s, positive in [x for x in ranked if whole[x[1]][1] == label][:5]:
            near = [(-n, i) for n, i in ranked if whole[i][1] != label and 50 * -s <= 100 * -n <= 95 * -s]
            found += [(anchor, positive, k + 1, i, -s, n) for k, (n, i) in enumerate(near[:3])]
    return sorted(found)


def test_negatives_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    rows = [(i, (v / 4).tolist(), i % 3) for i, v in enumerate(rng.normal(size=(400, 8)))]
    # Ties, a label of its own, and a small label.
    rows += [(400 + i, rows[i % 2][1], i % 3) for i in range(20)] + [(500, rows[3][1], 7), (510, rows[4][1], 8),
                                                                  (511, rows[4][1], 8)]
    odd = [(600, None, 1), (610, [None] * 8, 1), (620, [float("nan")] * 8, 1), (630, [], 1), (640, rows[0][1], None),
           (None, rows[0][1], 1), (650, [1e30] * 8, 1), (660, [float("inf")] * 8, 1), rows[5]]
    schema = "vec_id bigint, embedding array<float>, label int, size int, part int"
    table = spark.createDataFrame([(*r, 1, 1) for r in rows + odd], schema)
    got = hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, 10)
    assert hard_negatives(table.limit(0), F.lit(True)).count() == 0
