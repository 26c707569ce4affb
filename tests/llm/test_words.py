"""Words of more texts than are taken at once."""

from __future__ import annotations

import pyarrow as pa

from fleetcarbon.llm import decontamination


def test_words_keep_the_number_of_their_text():
    texts = pa.array([f"One, {i}!" for i in range(1200)])
    found = [(first + row, word) for first, words, rows, _ in decontamination._terms(texts) for row, word in zip(rows.tolist(), words.tolist())]
    assert [row for row, _ in found] == [i for i in range(1200) for _ in range(2)]
    assert len({word for _, word in found[::2]}) == 1
    assert max(size for _, _, _, size in decontamination._terms(texts)) < 1200
