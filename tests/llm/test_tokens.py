import json
import os
import random
import zlib
from array import array

import pytest
from tokenizers import Tokenizer

from orbitload.llm import bpe, token_files
from orbitload.llm.batches import new_folder

from .rows import ODD_TEXTS, documents, odd_documents, prose


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def test_encoding_equals_the_library(path, library):
    with open(path) as file:
        codec = bpe.BytePairCodec(file.read())
    draw = random.Random(1)
    pieces = [" ", "  ", "\n", "\t", "the", " hello", "'s", "'LL", "1", "٣", "é", "漢", "😀", " ", "\x1c", "\x85", "½", "<|endoftext|>", ".", "_", "\r\n"]
    texts = ["".join(draw.choice(pieces) for _ in range(draw.randrange(12))) for _ in range(4000)]
    for text in [*texts, *filter(None, ODD_TEXTS), "the" * 700, "é漢😀" * 200, prose(3, 500)]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert list(array("I", codec.encode(text))) == ids, text[:80]
        assert codec.decode(codec.encode(text)) == library.decode(ids, skip_special_tokens=False) == text


def test_documents_round_trip(spark, path):
    rows = bpe.encode_documents(odd_documents(spark), path).collect()
    assert all(r.decoded == (r.text or "") and 4 * r.n_tokens == len(r.token_ids) for r in rows)


def test_token_files_hold_the_stream(spark, path, library):
    texts = [*ODD_TEXTS, *(prose(i, 40) for i in range(50))]
    docs = documents(spark, texts).repartition(5)
    folder = new_folder(spark, "token-files")
    token_files.write_token_files(docs, folder, path, end_id=2)
    rows = token_files.checksums(token_files.read_token_files(spark, folder)).orderBy("doc_id").collect()
    start = 0
    for row, text in zip(rows, texts, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(array("I", ids).tobytes()))
        start += len(ids)


def test_token_files_of_an_empty_table(spark, path):
    folder = new_folder(spark, "token-files")
    token_files.write_token_files(documents(spark, [None]).limit(0), folder, path, end_id=2)
    assert token_files.read_token_files(spark, folder).count() == 0


def test_other_tokenizers_are_refused(path):
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    token_files.check_tokenizer(json.dumps(spec))
    cut = spec["pre_tokenizer"]
    for change in ({"normalizer": {"type": "NFC"}}, {"pre_tokenizer": None}, {"pre_tokenizer": cut | {"add_prefix_space": True}},
                   {"pre_tokenizer": cut | {"use_regex": False}}, {"model": {"type": "BPE", "ignore_merges": True}}, {"model": {"type": "Unigram"}}):
        with pytest.raises(ValueError, match=next(iter(change))):
            token_files.check_tokenizer(json.dumps(spec | change))
