"""Packing of documents into training sequences, checked piece by piece."""

import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orbitload.llm import packing
from orbitload.llm.queries import byte_tokenizer
from tests.llm.rows import documents, odd_documents, prose


def placed(pieces):
    """Pieces of each sequence in order of their offsets."""
    found = defaultdict(list)
    for row in sorted(pieces.collect(), key=lambda r: r.offset):
        found[row.sequence_id].append(row)
    return found


@pytest.mark.parametrize("capacity", [
    packing.Capacity(100), packing.Capacity(100, documents=3), packing.Capacity(100, attention=4000, weights=(1, 0.2, 0.5))])
def test_every_capacity_holds_and_pieces_leave_no_gap(spark, capacity):
    docs = documents(spark, [prose(i, random.Random(i).choice([3, 10, 40, 70, 300])) for i in range(400)]).repartition(5)
    pieces = packing.cut_documents(docs, byte_tokenizer(), 0, min(capacity.tokens, int(capacity.limits()[2] ** 0.5)))
    found = placed(packing.pack(pieces, capacity))
    assert sum(map(len, found.values())) == pieces.count()
    for rows in found.values():
        end = 0
        for row in rows:
            assert row.offset == end
            end += row.length
        assert end <= capacity.tokens and len(rows) <= (capacity.documents or 100)
        assert sum(r.length ** 2 for r in rows) <= capacity.limits()[2]
    if capacity == packing.Capacity(100):
        assert len(found) <= -(-pieces.agg(F.sum("length")).first()[0] // 100) + 2


def test_packed_ids_are_those_of_the_tokenizers_library(spark):
    docs = odd_documents(spark).unionByName(documents(spark, [prose(1, 5000)], first=100), allowMissingColumns=True)
    pieces = packing.cut_documents(docs, byte_tokenizer(), 0, 256, with_ids=True)
    packed = packing.pack(pieces, packing.Capacity(256))
    sequences = {row.sequence_id: row for row in packing.sequences(packed).collect()}
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = defaultdict(list)
    for row in docs.select("doc_id", "text").collect():
        texts[row.doc_id].append(library.encode(row.text or "", add_special_tokens=False).ids + [0])
    found = defaultdict(list)
    for row in packed.collect():
        cut = sequences[row.sequence_id].tokens[row.offset:row.offset + row.length]
        assert row.offset + row.length in sequences[row.sequence_id].ends
        assert cut == row.tokens
        assert row.length == 256 or row.piece == 0
        found[row.doc_id].append((row.start, cut))
    for doc, ids in texts.items():
        pieces_of = sorted(found[doc])
        assert sum(len(cut) for _, cut in pieces_of) == sum(map(len, ids))
        assert all(cut == ids[0][start:start + len(cut)] for start, cut in pieces_of)


def test_no_documents_give_no_sequences(spark):
    pieces = packing.cut_documents(documents(spark, []), byte_tokenizer(), 0, 64)
    assert packing.pack(pieces, packing.Capacity(64)).count() == 0


def test_a_piece_that_fits_nowhere_is_an_error():
    with pytest.raises(ValueError):
        packing.best_fit({50: 1}, packing.Capacity(100, attention=2000))
