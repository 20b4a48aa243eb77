"""Fixtures for the corpus operators."""

import pytest

from chargegrid.llm import (
    bloom,
    exact_search,
    frames,
    kneser_ney,
    near_dedup,
    packing,
    sharding,
    vector_index,
)
from chargegrid.llm.queries import MULTILINGUAL_VOCABULARY, PACKING_VOCABULARY
from chargegrid.llm.vocabulary import get_vocabulary_path


@pytest.fixture(params=["as it is", "as if huge"])
def any_corpus_size(request, monkeypatch):
    """Run a test with the defaults, then with block sizes and broadcast thresholds that force the large-corpus paths."""
    if request.param == "as if huge":
        request.getfixturevalue("huge_paths")
        monkeypatch.setattr(frames, "SLICE_SIZE", 500)
        monkeypatch.setattr(kneser_ney, "BLOCK_BYTES", 2000)
        monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", 3)
        monkeypatch.setattr(packing, "FEWEST_LANES", 3)
        monkeypatch.setattr(sharding, "RANGE_BYTES", 3000)
        monkeypatch.setattr(sharding, "FEWEST_PROBES", 1)
        monkeypatch.setattr(near_dedup, "CROWD", 4)
        monkeypatch.setattr(bloom, "PAGE_WORDS", 1)
        monkeypatch.setattr(bloom, "MOST_PAGES", 2)
        monkeypatch.setattr(exact_search, "PAGE_CELLS", 4)
        monkeypatch.setattr(vector_index, "TEAM_ROWS", 150)
        monkeypatch.setattr(vector_index, "CELL_VECTORS", 40)


@pytest.fixture(scope="session")
def json_vocabulary():
    return get_vocabulary_path(PACKING_VOCABULARY)


@pytest.fixture(scope="session")
def rank_vocabulary():
    return get_vocabulary_path(MULTILINGUAL_VOCABULARY)
