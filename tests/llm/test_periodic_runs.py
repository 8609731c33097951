"""Periodic passages, against a comparison of each word with all later ones."""

import random

import numpy as np
import pytest

from orbitload.llm import periodic_runs
from tests.llm.rows import documents, odd_documents


def all_runs(words):
    """Every run of a list of words, shortest periods first."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end - start + q
            if length >= max(6, 4 * q) and end > start:
                found.setdefault((start, length), q)
            start = end + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def looping(seed):
    """Words over a small alphabet, made up so that loops of many periods meet, nest and break off."""
    draw, words = random.Random(seed), []
    alphabet = "ab ab abc abcde".split(" ")[seed % 4]
    while len(words) < 40 + seed % 200:
        part = [draw.choice(alphabet) for _ in range(draw.randrange(1, 12))]
        words += part * draw.choice([1, 1, 2, 4, 7]) + part[:draw.randrange(len(part))]
    return words


@pytest.mark.parametrize("tile", [16, 1024])
def test_runs_are_those_of_a_full_comparison(spark, monkeypatch, tile):
    monkeypatch.setattr(periodic_runs, "TILE", tile)
    texts = [looping(seed) for seed in range(300)]
    found = periodic_runs.find_runs(documents(spark, map(" ".join, texts)).repartition(3)).collect()
    assert len(found) == len(texts)
    for row in found:
        words = texts[row.doc_id]
        runs = all_runs(words)
        assert [tuple(r) for r in row.runs or []] == runs
        repeated = {i for start, length, q in runs for i in range(start + q, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in repeated)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    found = periodic_runs.find_runs(docs).collect()
    assert len(found) == docs.count()
    by_id = {row.doc_id: row for row in found}
    assert by_id[0].runs is None and by_id[0].collapsed == ""
    assert [tuple(r) for r in by_id[7].runs] == [(0, 20_000, 1)] and by_id[7].collapsed == "a"
    assert [tuple(r) for r in by_id[8].runs] == [(0, 50, 1)]
    assert periodic_runs.summary(periodic_runs.find_runs(docs.limit(0))).count() == 0


def test_a_tile_holds_but_a_part_of_a_long_run():
    words = np.zeros(50_000, np.int32)
    assert max(len(part) for low, _, part in periodic_runs.tiles(words) if low <= 64) <= 1024 + 6 * 64
