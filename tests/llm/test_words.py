import tracemalloc

import pyarrow as pa

from terrasum.llm import words


def test_hashing_a_column_takes_memory_for_one_small_slice():
    column = pa.array(["some words to hash " * 50] * 8000)
    words._powers.clear()
    tracemalloc.start()
    for _, _, data, offsets in words.text_slices(column):
        starts, ends, _ = words.word_bounds(data, offsets)
        words.span_hashes(data, starts, ends)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60 << 20
