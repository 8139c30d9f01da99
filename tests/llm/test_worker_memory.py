"""What Python workers keep between the steps of a job."""

from __future__ import annotations

import json

import pytest

from laneshift.llm import pieces, similarity_join


class _Steps:
    """Stands in for a DataFrame and hands back the function that its workers would run."""

    def select(self, *columns):
        return self

    def mapInArrow(self, run, schema):
        return run


@pytest.mark.parametrize(
    "step",
    [
        lambda docs: similarity_join._per_document(docs, 5),
        lambda docs: similarity_join._signature_rows(docs, 5, 80, 3, 0),
        lambda docs: similarity_join._contents(docs, 5),
    ],
)
def test_similarity_steps_free_the_tokenizer_of_earlier_steps(step, tmp_path):
    vocabulary = {"version": "1.0", "added_tokens": [], "model": {"type": "WordLevel", "vocab": {"a": 0}, "unk_token": "a"}}
    path = tmp_path / "words.json"
    path.write_text(json.dumps(vocabulary))
    pieces.encoder(str(path), pieces.ids_as_bytes)
    assert pieces.encoder.cache_info().currsize
    assert list(step(_Steps())(iter([]))) == []
    assert pieces.encoder.cache_info().currsize == 0
