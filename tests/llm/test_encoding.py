"""Byte-level encoding, packing and chat formatting against plain libraries and round trips."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from pricetrail.llm import byte_bpe, chat, packing, rank_arrays

RANKS = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
VOCABULARY = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
WORDS = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"


def reference():
    return tiktoken.Encoding(
        "own", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(RANKS), special_tokens={}
    )


def test_ids_equal_those_of_tiktoken_and_decode_to_the_text(odd_docs):
    texts = sorted((r.doc_id, r.text or "") for r in odd_docs.collect())
    encoded = byte_bpe.encoded(odd_docs, RANKS)
    found = sorted((r.doc_id, list(r.ids)) for r in encoded.collect())
    plain = reference()
    assert found == [(doc_id, plain.encode_ordinary(text)) for doc_id, text in texts]
    digests = sorted((r.doc_id, r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in byte_bpe.digests(encoded, RANKS).collect())
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    ids = [(d, t, plain.encode_ordinary(t)) for d, t in texts]
    assert digests == [(d, len(i), sha(" ".join(map(str, i))), sha(t)) for d, t, i in ids]


def test_many_short_strings_are_encoded_in_few_calls():
    # Made up for the test: letters, marks and white space of all kinds, and the control characters themselves.
    rnd = np.random.default_rng(5)
    letters = list("abΣς'sİ1_.é\u0301\u0308\u3000\u0085\n \x01\x02ﬁ日😀<|>")
    strings = ["".join(rnd.choice(letters, rnd.integers(0, 9))) for _ in range(3000)] + ["<|endoftext|>", "\u0301a", "a\x01", ""]
    plain = Tokenizer.from_file(WORDS)
    plain.encode_special_tokens = True
    calls = []

    class Counted:
        def encode_batch_fast(self, texts, **how):
            calls.append(len(texts))
            return plain.encode_batch_fast(texts, **how)

    assert packing.encode_all(Counted(), strings) == [x.ids for x in plain.encode_batch(strings, add_special_tokens=False)]
    clean = [x for x in strings if packing.MARK not in x]
    calls.clear()
    packing.encode_all(Counted(), clean)
    assert sum(calls) <= 3 + len(clean) // packing.TOGETHER
    # White space matters to this vocabulary, so strings stay apart.
    spaced = Tokenizer.from_file(VOCABULARY)
    assert packing.encode_all(spaced, clean) == [x.ids for x in spaced.encode_batch(clean, add_special_tokens=False)]


def test_rank_arrays_equal_the_tokenizers_library(odd_docs, no_docs):
    plain = Tokenizer.from_file(VOCABULARY)
    texts = sorted((r.doc_id, r.text or "") for r in odd_docs.collect())
    encoded = rank_arrays.encoded(odd_docs, VOCABULARY)
    ids = [(doc_id, plain.encode(text, add_special_tokens=False).ids) for doc_id, text in texts]
    assert sorted((r.doc_id, list(r.ids)) for r in encoded.collect()) == ids
    sha = lambda data: hashlib.sha256(data).hexdigest()
    digests = sorted(map(tuple, rank_arrays.digests(encoded, VOCABULARY).collect()))
    assert digests == [(d, len(i), sha(np.array(i, "<u4").tobytes()), sha(t.encode())) for (d, t), (_, i) in zip(texts, ids)]
    assert rank_arrays.encoded(no_docs, VOCABULARY).count() == 0


def test_rank_arrays_on_random_strings_long_words_and_special_tokens():
    # Made up for the test: few letters make many overlapping merges.
    rnd = np.random.default_rng(3)
    pools = ["the int", "'ll 've 12\n\t", "äöß日本😀\u3000\u0085 ", "etaoin"]
    texts = ["".join(rnd.choice(list(pools[i % 4]), rnd.integers(1, 40))) for i in range(4000)]
    texts += ["<|endoftext|>", "a <|endoftext|><|endoftext|> b", "<|endoftext|", "ab" * 300, "".join(rnd.choice(list("etaoin"), 5000)), ""]
    plain, own = Tokenizer.from_file(VOCABULARY), rank_arrays.RankArrays(open(VOCABULARY, encoding="utf-8").read())
    found = own.encode_all(texts)
    assert found == [e.ids for e in plain.encode_batch(texts, add_special_tokens=False)]
    assert [own.decode(ids) for ids in found] == texts
    ids = rnd.integers(0, 50257, (500, 4)).tolist()
    assert [own.decode(i) for i in ids] == [plain.decode(i, skip_special_tokens=False) for i in ids]


def test_every_token_is_packed_once_without_gaps(odd_docs):
    tokenizer = Tokenizer.from_file(WORDS)
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    pieces = [r for r in packing.packed(odd_docs, WORDS).collect()]
    for doc_id in set(texts) - {4}:
        ids = np.array(tokenizer.encode(texts[doc_id], add_special_tokens=False).ids + [1], "<u4")
        own = sorted((p.start, p.length, p.ids_crc32) for p in pieces if p.doc_id == doc_id)
        assert [p[0] for p in own] == list(range(0, len(ids), packing.SEQUENCE))
        assert all(zlib.crc32(ids[a : a + n]) == crc for a, n, crc in own)
        assert sum(n for _, n, _ in own) == len(ids)
    for sequence in {p.sequence_id for p in pieces}:
        inside = sorted((p.offset, p.length) for p in pieces if p.sequence_id == sequence)
        end = 0
        for offset, length in inside:
            assert offset == end
            end += length
        assert end <= packing.SEQUENCE


def test_no_documents_make_no_sequences(no_docs):
    assert packing.packed(no_docs, WORDS).count() == 0


def test_plan_places_every_piece_and_wastes_little():
    """The lengths come from cutting up full sequences, so a packing without waste exists."""
    cuts = np.random.default_rng(1).integers(1, 128, (20_000, 2))
    cuts.sort(axis=1)
    parts = np.diff(cuts, axis=1, prepend=0, append=128)
    histogram = np.bincount(parts[parts > 0], minlength=129)[1:]
    plan = packing.plan_sequences(histogram)
    filled = np.zeros(int(plan.sequence.max()) + histogram.sum(), np.int64)
    for u, count in enumerate(histogram, 1):
        rows = np.flatnonzero(plan.size == u)
        number = np.arange(count)
        at = rows[np.searchsorted(plan.first[rows], number, "right") - 1]
        np.add.at(filled, plan.sequence[at] + (number - plan.first[at]) // plan.each[at], u)
    used = filled[filled > 0]
    assert filled.sum() == (histogram * np.arange(1, 129)).sum()
    assert used.max() <= 128 and used.mean() > 0.98 * 128


def test_turns_with_control_strings_read_back(spark):
    # Made up for the test: texts that hold markers, escapes and nothing.
    turns = [
        (1, 0, "user", r"<turn> \</turn> \\"),
        (1, 1, "assistant", "<text>\\"),
        (1, 2, None, None),
        (2, 0, "assistant", ""),
    ]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    formatted = chat.formatted_turns(df, RANKS)
    found = {r.conv_id: r for r in chat.conversation_digests(formatted, RANKS).collect()}
    said = "".join(f"{role or ''}\n{text or ''}\n" for c, _, role, text in turns if c == 1)
    assert found[1].n_turns == 3
    assert found[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert found[1].loss_chars == len("<text>\\")
    assert found[1].loss_sha256 == hashlib.sha256(b"<text>\\").hexdigest()
    assert found[2].loss_chars == 0
