"""Token counts, token files and packing, against the tokenizer library on whole texts."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tablewright.llm import packing
from tablewright.llm.chunks import ChunkEncoder, blocks, id_bytes
from tablewright.llm.elias_fano import EliasFano
from tablewright.llm.token_counts import count_tokens
from tablewright.llm.token_files import read_token_files, write_token_files

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("name", FILES)
def test_chunks_give_the_ids_of_whole_texts(tokenizers_dir, name):
    path = f"{tokenizers_dir}/{name}"
    whole, chunked = Tokenizer.from_file(path), ChunkEncoder(path, id_bytes)
    parts = [" ", "  ", "\n", "\n\n", "\t", " \n", "　", "\xa0", "\x1c", "a", "Foo,", "bar.", "don't", "'s", "1²3", "…",
             "élan", "é", "ŸẞǅĿ", "<|endoftext|>", "ΑΣ", "...", "!?", "日本"]
    rng = random.Random(1)
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))
        assert chunked.ids(text) == as_bytes(whole.encode(text, add_special_tokens=False).ids), ascii(text)


@pytest.mark.parametrize("name", FILES)
def test_every_letter_alone_and_inside_words(tokenizers_dir, name):
    path = f"{tokenizers_dir}/{name}"
    whole, chunked = Tokenizer.from_file(path), ChunkEncoder(path, id_bytes)
    texts = [t for c in map(chr, range(0x3000)) for t in (c, f"a {c}stanbul", f"Ab{c}")]
    wrong = [ascii(t) for t, e in zip(texts, whole.encode_batch(texts, add_special_tokens=False)) if chunked.ids(t) != as_bytes(e.ids)]
    assert not wrong


def test_blocks_join_to_the_text():
    text = "ab  cd\n ef " * 500 + "x" * 100
    assert "".join(blocks(text, 64)) == text and len(list(blocks(text, 64))) > 10
    assert list(blocks("")) == [""]


def test_counts(odd_docs, no_docs, docs, tokenizers_dir):
    path = f"{tokenizers_dir}/{FILES[0]}"
    whole = Tokenizer.from_file(path)
    for table in (odd_docs, docs):
        want = Counter((r.doc_id, len((r.text or "").encode()), len(whole.encode(r.text or "", add_special_tokens=False)))
                       for r in table.collect())
        assert Counter(map(tuple, count_tokens(table, path).select("doc_id", "n_bytes", "n_tokens").collect())) == want
    assert count_tokens(no_docs, path).count() == 0


def test_elias_fano_round_trip():
    rng = np.random.default_rng(0)
    for n in (0, 1, 2, 5, 600, 5000):
        for high in (0, 1, 10, 1000, 2**40, 2**62):
            for low in (0, -high):
                values = np.sort(rng.integers(low, high + 1, n))
                held = EliasFano.from_bytes(EliasFano.of(values).to_bytes())
                assert len(held) == n and (n == 0 or (held.select(np.arange(n)) == values).all())


def test_token_files_round_trip(odd_docs, no_docs, tokenizers_dir, tmp_path):
    path = f"{tokenizers_dir}/{FILES[1]}"
    whole = Tokenizer.from_file(path)
    read = read_token_files(write_token_files(odd_docs, str(tmp_path), path, 2), str(tmp_path), block=4).toPandas()
    want = Counter((r.doc_id, as_bytes([*whole.encode(r.text or "", add_special_tokens=False).ids, 2])) for r in odd_docs.collect())
    assert Counter((None if i != i or i is None else int(i), b) for i, b in zip(read["id"], read["ids"])) == want
    assert read["start"].tolist() == [0, *np.cumsum(read["n_tokens"])[:-1]]
    ids = [-1 if i != i or i is None else i for i in read["id"]]
    assert ids == sorted(ids)
    assert read_token_files(write_token_files(no_docs, str(tmp_path), path, 2), str(tmp_path)).count() == 0


def best_fit(lengths, capacity):
    """Fill of each sequence when every piece is placed on its own."""
    fills = []
    for length in sorted(lengths, reverse=True):
        fits = [f for f in fills if capacity - f >= length]
        if fits:
            fills[fills.index(max(fits))] += length
        else:
            fills.append(length)
    return sorted(fills)


def test_plan_is_best_fit_decreasing():
    rng = random.Random(3)
    for _ in range(500):
        capacity = rng.choice([5, 10, 16, 31, 64])
        lengths = [rng.randint(1, capacity) for _ in range(rng.randint(0, 60))]
        runs, held = sorted(packing.plan(Counter(lengths), capacity)), defaultdict(list)
        for length, n in Counter(lengths).items():
            own = [r for r in runs if r[0] == length]
            for piece in range(n):
                _, first, sequence, offset = [r for r in own if r[1] <= piece][-1]
                held[sequence + piece - first].append((offset, length))
        for pieces in held.values():
            ends = np.cumsum([n for _, n in sorted(pieces)]).tolist()
            assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]]
        assert sorted(sum(n for _, n in p) for p in held.values()) == best_fit(lengths, capacity)


def test_packing(odd_docs, no_docs, tokenizers_dir):
    path = f"{tokenizers_dir}/{FILES[0]}"
    whole = Tokenizer.from_file(path)
    packed = packing.pack_documents(odd_docs, path, 0, capacity=64, with_ids=True).toPandas()
    for _, own in packed.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *np.cumsum(own["length"])[:-1]] and own["length"].sum() <= 64
    assert sorted(packed.groupby("sequence_id")["length"].sum()) == best_fit(packed["length"], 64)
    assert all(zlib.crc32(i) == c and len(i) == 4 * n for i, c, n in zip(packed["ids"], packed["ids_crc32"], packed["length"]))
    long = packed[packed.doc_id == 13].sort_values("piece")
    assert b"".join(long["ids"]) == as_bytes([*whole.encode("word " * 3000, add_special_tokens=False).ids, 0])
    assert set(long["length"][1:]) == {64}
    assert packing.pack_documents(no_docs, path, 0).count() == 0
