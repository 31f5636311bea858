"""Tests that corpus jobs release memory in the Python driver and worker processes."""

import gc

import pyarrow as pa

from labcohort.llm import batches
from labcohort.llm.bpe import BacktrackingEncoder, encode_documents
from tests.llm.support import make_documents


def test_driver_does_not_retain_encoder(spark):
    def count_encoders():
        return sum(type(obj) is BacktrackingEncoder for obj in gc.get_objects())

    gc.collect()
    initial_count = count_encoders()
    gc.disable()
    try:
        encoded = encode_documents(make_documents(spark, ["two words"]))
        assert count_encoders() == initial_count
    finally:
        gc.enable()
    assert encoded.first().n_tokens == 2


def test_memory_is_released_once_after_last_slice(monkeypatch):
    events = []
    monkeypatch.setattr(batches, "release_memory", lambda: events.append("released"))
    for _, texts in batches.iter_text_slices(
        pa.record_batch({"text": [text]}) for text in "ab"
    ):
        events += texts.to_pylist()
    assert events == ["a", "b", "released"]
