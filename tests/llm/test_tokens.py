"""Own encoders and alignments against the tokenizers' libraries and brute force."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adresko.llm.byte_bpe import byte_bpe, decode_ids, encode_texts
from adresko.llm.token_alignment import align_texts, common_ends, link_tokens

BYTE_FILE, PIECE_FILE = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))

# Texts made up for the test: white space of all kinds, special tokens, long words and copies.
ODD_TEXTS = [
    None, "", " ", "a\n ", "next", "a\n  b", "a \n b", "a  <|endoftext|>b <|endoftext|> c<|endoftext|><|endoftext", "  x    y z 　 q",
    "x" * 3000, "é été  à l'école's don't 12ab \t\n\r\n q", "日本 語 の  x", "a\x00 b\x85 c\x1c d \x1f e", "ab" * 500 + " " * 50 + "z", "ﬁ ½ café Å",
    "<s> hi </s> <unk>", "the cat sat on the mat", "the cat sat on the mat", "=" * 900 + " ----" * 40, "▁ a▁b", "😀😀 👩‍👩‍👧",
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i if i != 3 else None, t, "?") for i, t in enumerate(ODD_TEXTS)] + [(16, "again", "?")]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(BYTE_FILE)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="abeht in'\n é1.<|>", max_size=90))
def test_words_merge_like_the_library(library, text):
    ids, _ = byte_bpe(BYTE_FILE).encode_pieces([text])
    assert ids.tolist() == library.encode(text, add_special_tokens=False).ids


def test_one_tree_and_trees_side_by_side_agree():
    bpe = byte_bpe(BYTE_FILE)
    for word in (b"internationalisation", b"hhhhehehe", b"ab", b"the the the"):
        assert bpe._merge_long(bpe.of_byte[list(word)].tolist()) == bpe.encode_words([word])[0].tolist()


def test_texts_encode_and_decode_like_the_library(spark, odd_docs, made_up_docs, no_docs, library):
    docs = odd_docs.select("doc_id", "text").unionByName(made_up_docs.select("doc_id", "text"))
    got = Counter((r.doc_id, tuple(r.ids), r.text) for r in decode_ids(encode_texts(docs, BYTE_FILE), BYTE_FILE).collect())
    expected = Counter()
    for r in docs.collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        expected[r.doc_id, tuple(ids), library.decode(ids, skip_special_tokens=False)] += 1
    assert got == expected
    assert encode_texts(no_docs, BYTE_FILE).count() == 0


def test_decoding_replaces_broken_characters(spark, library):
    ids = library.encode("é😀", add_special_tokens=False).ids[1:]
    rows = spark.createDataFrame([(1, ids), (2, None), (3, [])], "doc_id long, ids array<int>")
    assert {r.doc_id: r.text for r in decode_ids(rows, BYTE_FILE).collect()} == {1: library.decode(ids, skip_special_tokens=False), 2: "", 3: ""}


@given(st.lists(st.tuples(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60))), max_size=5))
def test_common_ends_match_set_intersection(texts):
    ends, at = ([], []), ([0], [0])
    for i, pair in enumerate(texts):
        for k in (0, 1):
            ends[k].extend(sorted(100 * i + x for x in pair[k] | {61}))
            at[k].append(len(ends[k]))
    first, second = common_ends(*(np.array(x, np.int64) for x in (*ends, *at)))
    assert [ends[0][i] for i in first] == [ends[1][i] for i in second] == sorted(set(ends[0]) & set(ends[1]))


def _groups(text, library, model):
    """The groups of a text as pairs of id lists, by comparing all ends."""
    letters = byte_bpe(BYTE_FILE).token_bytes
    a, b = library.encode(" " + text, add_special_tokens=False).ids, model.encode(text)
    names = [model.id_to_piece(i) for i in b]
    said = [[letters[i] for i in a], [bytes([int(n[3:5], 16)]) if model.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(b, names, strict=True)]]
    if not text or any(b"".join(x) != (" " + text).encode() for x in said):
        return []
    ends = [np.cumsum([len(t) for t in x]).tolist() for x in said]
    found, i, j = [], 0, 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        x, y = ends[0].index(end) + 1, ends[1].index(end) + 1
        found.append((a[i:x], b[j:y]))
        i, j = x, y
    return found


def test_links_match_brute_force(odd_docs, made_up_docs, no_docs, library):
    from sentencepiece import SentencePieceProcessor

    plain = type(library).from_file(BYTE_FILE)
    plain.encode_special_tokens = True
    model = SentencePieceProcessor(model_file=PIECE_FILE)
    docs = odd_docs.select("doc_id", "text").unionByName(made_up_docs.where("doc_id >= 30").select("doc_id", "text"))
    rows = [(r.doc_id, _groups(r.text or "", plain, model)) for r in docs.collect()]
    links = [Counter((x, y) for a, b in groups for x in a for y in b) for _, groups in rows]
    held, top = Counter(p for c in links for p in c), defaultdict(int)
    for (x, _), n in held.items():
        top[x] = max(top[x], n)
    ids = Counter((doc_id, *(tuple(i for g in groups for i in g[k]) for k in (0, 1))) for doc_id, groups in rows)
    assert Counter((r.doc_id, tuple(r.a), tuple(r.b)) for r in align_texts(docs, BYTE_FILE, PIECE_FILE).collect()) == ids
    expected = Counter()
    for (doc_id, groups), found in zip(rows, links, strict=True):
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        best = sum(n for p, n in found.items() if held[p] == top[p[0]])
        sums = sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), found.total(), best, sum(n * held[p] for p, n in found.items())
        expected[doc_id, *sums, hashlib.sha256(text.encode()).hexdigest() if groups else ""] += 1
    assert Counter(map(tuple, link_tokens(docs, BYTE_FILE, PIECE_FILE).collect())) == expected
    assert link_tokens(no_docs, BYTE_FILE, PIECE_FILE).count() == 0
