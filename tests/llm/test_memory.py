"""What a task holds while it goes through many texts. All texts are made up for the tests."""

import tracemalloc

import numpy as np
import pyarrow as pa

from nxguard.llm.overlap import _emit_smallest
from nxguard.llm.words import lean


def test_emitting_shingles_holds_little_beside_the_text():
    rng = np.random.default_rng(3)
    texts = [" ".join(map(str, rng.integers(0, 99_999, 300))) for _ in range(3000)]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], names=["text"])
    tracemalloc.start()
    sets = np.concatenate([np.unique(entries["set"]) for entries in _emit_smallest(5, 80)(iter([batch]))])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(np.unique(sets)) == len(texts)
    assert peak < 50e6, peak


def resident():
    """Bytes of memory that this process holds and that no file backs."""
    with open("/proc/self/status") as status:
        return next(int(line.split()[1]) << 10 for line in status if line.startswith("RssAnon"))


def test_a_python_process_gives_memory_back_after_its_task():
    last = []

    def work(batches):
        for batch in batches:
            held = [b"x" * 1000 + str(i).encode() for i in range(200_000)]
            last.append(held[-1])
            yield batch

    before = resident()
    assert list(lean(work)(iter([1, 2]))) == [1, 2]
    assert resident() - before < 50e6
