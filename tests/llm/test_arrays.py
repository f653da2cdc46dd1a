"""Numpy parts of the operators against plain Python."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from sitepulse.llm.batches import bounded, text_buffer
from sitepulse.llm.bit_packing import bits_needed, pack, unpack
from sitepulse.llm.chat_format import escape, unescape
from sitepulse.llm.decontamination import find_items, index_items
from sitepulse.llm.encoding import encoder, read_tokenizer
from sitepulse.llm.quality import _first_network, _repetition, _strongest, fit_network, probability, sample
from sitepulse.llm.shingles import shingle_sets

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts(n, seed=1):
    """Random words with odd characters, made up for the tests."""
    rng = random.Random(seed)
    letters = list("aAbBzZ 's't  \n\t.,12éÉßΣσİı<|endoftext|>🙂中▁ ")
    return ["".join(rng.choice(letters) for _ in range(rng.randint(0, 60))) for _ in range(n)]


@pytest.mark.parametrize("width", [1, 7, 8, 13, 16, 17, 32])
def test_packed_values_are_found_at_any_position(width):
    values = np.random.default_rng(width).integers(0, 2**width, 103, dtype=np.uint64)
    packed = pack(values, width)
    assert len(packed) == -(-103 * width // 8)
    for start, count in ((0, 103), (5, 20), (102, 1), (50, 0)):
        assert unpack(packed, width, start, count).tolist() == values[start : start + count].tolist()


def test_bits_needed_and_overflow():
    assert [bits_needed(n) for n in (1, 2, 3, 49408, 65537)] == [1, 1, 2, 16, 17]
    with pytest.raises(ValueError):
        pack(np.array([8]), 3)


def test_slices_keep_all_rows_and_bound_their_bytes():
    texts = ["a" * n for n in (3, 0, 50, 2, 2, 90)] + [None]
    parts = list(bounded(iter([pa.record_batch({"text": pa.array(texts)})]), "text", 52))
    assert [t for p in parts for t in p.column("text").to_pylist()] == texts
    assert all(p.num_rows == 1 or len(text_buffer(p.column("text"))[0]) <= 52 for p in parts)


def test_shingle_sets_follow_the_definition():
    texts = [*made_up_texts(300), "", " \n", "one", "ONE", "a b c d", "A b C d", "a b c d e", "a b c d e f", "a b c d e " * 3]
    sets = shingle_sets(*text_buffer(pa.array(texts)))

    def plain(text):
        words = ["".join(c.lower() if c.isascii() else c for c in w) for w in WORD.findall(text)]
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()

    expected = [plain(t) for t in texts]
    assert [len(s) for s in sets] == [len(s) for s in expected]
    names = {}
    for got, want in zip(sets, expected, strict=True):
        assert names.setdefault(frozenset(want), got.tobytes()) == got.tobytes()
    assert len(set(names.values())) == len(names)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_counts_equal_the_library(name):
    tokens = encoder(read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name)))
    texts = [*made_up_texts(3000), "", " ", "  a", "a  b ", "it's  don't", "a<|endoftext|>b."]
    if name.endswith(".model"):
        expected = [len(ids) for ids in tokens.model.encode(texts)]
    else:
        expected = [len(e.ids) for e in tokens.tokenizer.encode_batch(texts, add_special_tokens=False)]
        ids = [np.frombuffer(i, dtype="<u4").tolist() for i in tokens.ids(texts)]
        assert ids == [e.ids for e in tokens.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert tokens.counts(texts) == expected


def test_escaped_marks_can_be_restored():
    # Made-up texts that imitate the template's marks.
    texts = pa.array(["<|im_end|>", "<\\|a", "<\\\\|<||<|", "", "a<b|c", "<|im_end|><|im_start|>assistant"])
    assert "<|" not in "".join(escape(texts).to_pylist())
    assert unescape(escape(texts)).equals(texts)


def test_items_are_found_whole_and_slightly_changed():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(3000)]
    items = [(k, " ".join(rng.choices(words, k=n))) for k, n in enumerate((30, 45, 59, 12, 3))] + [(9, "")]
    filler = " ".join(rng.choices(words, k=200))
    cut = " ".join(items[1][1].split()[4:])
    changed = items[0][1].split()
    changed[28] = "other"
    texts = [filler, f"{filler} {items[2][1].upper()} {filler}", f"{filler}\n{cut}", " ".join(changed), items[3][1], "", None]
    found = find_items(*text_buffer(pa.array(texts)), index_items(items))
    assert {(text, item) for text, item, _, _ in found} == {(1, 2), (2, 1), (3, 0), (4, 3)}
    assert next(first for text, _, _, first in found if text == 1) == 200


@pytest.mark.parametrize(("length", "inserted", "similarity"), [(59, 3, 51 / 62), (200, 20, 192 / 220)])
def test_copies_with_inserted_words_are_measured_whole(length, inserted, similarity):
    item = [f"w{i}" for i in range(length)]
    copy = item[: length // 2] + [f"new{i}" for i in range(inserted)] + item[length // 2 :]
    # The text around the copy repeats some of the item's words.
    text = " ".join([*item[:7], *(f"a{i}" for i in range(9)), *copy, *(f"b{i}" for i in range(9)), *item[-7:]])
    found = find_items(*text_buffer(pa.array([text])), index_items([(1, " ".join(item))]))
    assert found == [(0, 1, pytest.approx(similarity), 16)]


@pytest.mark.parametrize("length", [6, 12, 39, 40, 59, 110, 250, 600])
def test_copies_with_as_many_changes_as_allowed_are_found(length):
    rng = random.Random(length)
    item = [f"w{i}" for i in range(length)]
    wanted = {tuple(item[i : i + 5]) for i in range(length - 4)}
    copies = []
    while len(copies) < 150:
        copy, similar = list(item), None
        # Changed, removed, added and moved words, until one more would be too many.
        while True:
            at, kind = rng.randrange(len(copy)), rng.randrange(5)
            end = at + (kind != 2)
            copy[at:end] = [] if kind == 1 else [f"new{rng.random()}"]
            if kind == 4:
                copy = copy[at:] + copy[:at]
            shingles = {tuple(copy[i : i + 5]) for i in range(len(copy) - 4)}
            if len(wanted & shingles) < 0.8 * len(wanted | shingles):
                break
            similar = " ".join(copy)
        copies.append(similar or " ".join(item))
    found = find_items(*text_buffer(pa.array(copies)), index_items([(1, " ".join(item))]))
    assert [text for text, *_ in found] == list(range(150))


def test_repetition_is_seen_up_to_the_end():
    varied = np.random.default_rng(3).integers(0, 256, 140, dtype=np.uint8)
    repeated = np.tile(np.frombuffer(b"buy now ", dtype=np.uint8), 14)
    assert _repetition(np.concatenate([varied, repeated])) > 5 > _repetition(np.concatenate([varied, varied[:112]]))


def test_network_learns_and_scores_odd_texts():
    rng = random.Random(5)
    words = "the of and region stone river light".split()
    # Made-up good prose and made-up junk.
    good = [" ".join(rng.choices(words, k=rng.randint(20, 200))) for _ in range(60)]
    junk = ["!!! ".join(rng.choices(words, k=rng.randint(20, 200))).upper() for _ in range(60)]
    labelled = [(np.frombuffer(t.encode(), dtype=np.uint8), int(i < 40)) for i, t in enumerate(good[:40] + junk[:40])]
    net = fit_network(lambda net: {i: sample(net, *row) for i, row in enumerate(labelled)}, 0.5, steps=40)
    scores = [probability(net, np.frombuffer(t.encode(), dtype=np.uint8)) for t in good[40:] + junk[40:]]
    assert min(scores[:20]) > 0.5 > max(scores[20:])
    for text in (b"", b"a", b"ab" * 100_000):
        assert 0 <= probability(net, np.frombuffer(text, dtype=np.uint8)) <= 1
    assert not fit_network(lambda net: {0: sample(net, np.frombuffer(b"x", dtype=np.uint8), 1)}, 0.9).weights.any()


def test_a_sample_finds_the_strongest_chunks_anywhere_in_a_long_text():
    rng = np.random.default_rng(3)
    net = _first_network(rng)
    data = rng.integers(97, 123, 300_000, dtype=np.uint8)
    data[200_100:200_700] = 48
    found = sample(net, data, 1)
    again = np.max([_strongest(net, chunk)[0][:-1] for chunk in found.chunks], axis=0)
    assert np.allclose(again, _strongest(net, data)[0][:-1], rtol=1e-4)
    assert any((chunk == 48).mean() > 0.9 for chunk in found.chunks) and len(found.chunks) <= len(again)


def test_a_word_is_encoded_when_it_is_first_looked_up():
    tokens = encoder(read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
    tokens.known.clear()
    # Made-up words: plain, with punctuation behind, punctuation alone, mixed, and none.
    words = ["Plain", "plain,", "...", "a1-b2", "", "Élan!"]
    assert [tokens.known[word] for word in words] == tokens._library(words)
    assert tokens.ids([" ".join(words)]) == tokens._library([" ".join(words)])
