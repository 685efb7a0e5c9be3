"""Near copies among made-up pictures, against a comparison of all with all."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from pixelsieve.operators.near_copies import _thumbnails, near_copies

PICTURE = "origin string, height int, width int, n_channels int, data binary, is_train boolean"


def made_up_pictures() -> list[tuple]:
    """Smooth random pictures, copies of changed brightness, one placeholder under many origins, an origin with two pictures."""
    rng = np.random.default_rng(6)
    rows = []
    base = [np.kron(rng.integers(0, 256, (8, 8, 3)), np.ones((2, 2, 1))) for _ in range(25)]
    for i, picture in enumerate(base):
        for change in (0, 3, -4, 5):
            changed = np.clip(picture + change, 0, 255).astype(np.uint8)
            rows.append((f"{i:02d}/{change}", 16, 16, 3, changed.tobytes(), change == 0 or i % 3 == 0))
    rows += [(f"hot/{i}", 8, 8, 1, bytes([90]) * 64, i % 2 == 0) for i in range(60)]
    rows += [("hot/0", 8, 8, 1, bytes([91]) * 64, True), ("hot/1", 8, 8, 1, bytes([91]) * 64, False), ("hot/1", 8, 8, 1, bytes([90]) * 64, False)]
    return rows + [("small", 4, 4, 1, bytes(16), False), (None, 8, 8, 1, bytes([90]) * 64, False)]


def test_equals_brute_force(spark):
    rows = made_up_pictures()
    mean = lambda h, c, data: (np.frombuffer(data, np.uint8).reshape(8, h // 8, 8, h // 8, c)[..., ::-1].mean((1, 3)) * np.ones(3)).round()
    thumbs = {(o, t, data): mean(h, c, data) for o, h, _, c, data, t in rows if o and h >= 8}
    for tolerance in (4, 30):
        pairs: dict[str, dict[str, int]] = {}
        for (one, held_in, _), a in thumbs.items():
            for (other, is_train, _), b in thumbs.items():
                distance = int(np.abs(a - b).max())
                if not held_in and is_train and distance <= tolerance:
                    near = pairs.setdefault(one, {})
                    near[other] = min(distance, near.get(other, 255))
        want = {(one, len(near), *min((d, other) for other, d in near.items())) for one, near in pairs.items()}
        found = near_copies(spark.createDataFrame(rows, PICTURE).repartition(3), tolerance).collect()
        assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_memory_does_not_follow_the_batch():
    shades = np.arange(2000) % 250
    data = np.repeat(shades.astype(np.uint8), 64 * 64 * 3).reshape(2000, -1)
    size = pa.array([64] * 2000, pa.int32())
    batch = pa.RecordBatch.from_pydict({"origin": [str(i) for i in range(2000)], "is_train": [True] * 2000, "height": size, "width": size,
                                        "n_channels": pa.array([3] * 2000, pa.int32()), "data": [row.tobytes() for row in data]})
    tracemalloc.start()
    try:
        found = next(_thumbnails(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert [row[0] for row in found.column("thumbnail").to_pylist()] == shades.tolist()
    assert peak < 100 << 20
