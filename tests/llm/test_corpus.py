"""Operators on whole corpora: token shards, mixes, domain scores, chats and audits."""

import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from adresko.llm import simple8b
from adresko.llm.chat_format import conversation_summary, format_conversations
from adresko.llm.chat_template import Escape, TemplateError, compile_template, parse
from adresko.llm.domain_score import score_by_target, score_documents, train_models
from adresko.llm.merkle import audit_replica, merkle_tree
from adresko.llm.queries import tokenizer_path
from adresko.llm.source_mix import mix_sources
from adresko.llm.token_files import read_token_shards, write_token_shards


@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 60_000), st.integers(0, 2**60 - 1)), max_size=700))
def test_packed_integers_round_trip(values):
    words, blocks = simple8b.encode(np.array(values, np.uint64))
    assert simple8b.decode(words, blocks, len(values)).tolist() == values


def test_packing_refuses_what_does_not_fit():
    with pytest.raises(ValueError):
        simple8b.encode(np.array([1 << 60], np.uint64))


def test_token_shards_equal_whole_text_encoding(spark, made_up_docs, no_docs, scratch_dir):
    from tokenizers import Tokenizer

    special = spark.createDataFrame([(-1, "It's <|endoftext|> \"'there\" a1b≠", "", "", "", ""), (-1, None, "", "", "", "")], made_up_docs.schema)
    docs = made_up_docs.unionByName(special)
    write_token_shards(docs, os.path.join(scratch_dir, "shards"), tokenizer_path())
    got = sorted(read_token_shards(spark, os.path.join(scratch_dir, "shards")).collect(), key=lambda r: r.start)
    tokenizer, start = Tokenizer.from_file(tokenizer_path()), 0
    for r, d in zip(got, sorted(docs.collect(), key=lambda d: (d.doc_id, d.text or "")), strict=True):
        ids = [*tokenizer.encode(d.text or "", add_special_tokens=False).ids, 1]
        assert (r.doc_id, r.start, r.n_tokens) == (d.doc_id, start, len(ids))
        assert zlib.crc32(r.ids) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    write_token_shards(no_docs, os.path.join(scratch_dir, "none"), tokenizer_path())
    assert read_token_shards(spark, os.path.join(scratch_dir, "none")).count() == 0


def test_mix_meets_targets_and_repeats(spark, no_docs):
    rows = [(i, "w " * (1 + i % 40), ["a", "b", "c", None][min(i % 9, 3)]) for i in range(3000)] + [(9000, None, "a"), (9001, "only", "tiny")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs).toPandas()
    assert len(mixed) == len(rows)
    total = mixed["size"].sum()
    sources = mixed.assign(taken=mixed["size"] * mixed["copies"]).groupby("source", dropna=False).agg({"taken": "sum", "target": "first", "source_size": "first"})
    assert abs(sources["target"].sum() - total) < 1e-6 * total
    assert ((sources["taken"] - sources["target"]).abs() <= 40).all()
    assert (sources["target"] <= 3 * sources["source_size"] + 1e-6).all()
    assert mixed["copies"].max() <= 3
    again = mix_sources(docs.repartition(7)).toPandas()
    assert sorted(zip(mixed.doc_id, mixed.copies, strict=True)) == sorted(zip(again.doc_id, again.copies, strict=True))
    assert mix_sources(no_docs).count() == 0


def test_scores_separate_held_out_texts(spark, no_docs):
    rng = np.random.default_rng(3)
    kinds = [[f"sea{i}" for i in range(60)] + ["the", "of"], [f"law{i}" for i in range(60)] + ["the", "of"]]
    texts = [" ".join(rng.choice(kinds[i % 2], 50)) for i in range(400)]
    docs = spark.createDataFrame([(i, t, i % 2 == 0) for i, t in enumerate(texts)], "doc_id long, text string, is_target boolean")
    models = train_models(docs.where("doc_id < 300"))
    held_out = docs.where("doc_id >= 300").unionByName(spark.createDataFrame([(900, None, None), (901, " ", None)], docs.schema))
    scores = {r.doc_id: r.score for r in score_documents(held_out, models).collect()}
    assert all((scores[i] < 0) == (i % 2 == 0) for i in range(300, 400))
    assert scores[900] is None and scores[901] is None
    assert score_documents(no_docs, models).count() == 0


def test_scores_match_exact_counts_of_many_words(spark):
    # More distinct words and pairs than a small table of counts could tell apart.
    texts = [" ".join(f"w{i}x{j * j % 3001}" for j in range(3000)) for i in range(120)] + ["W0x0 w0x1 w0x4 new w0x0", "w5x0"]
    docs = spark.createDataFrame([(i, t, i % 3 == 0) for i, t in enumerate(texts)], "doc_id long, text string, is_target boolean").repartition(4)
    models = train_models(docs.where("doc_id < 120"))
    words, pairs = [Counter(), Counter()], [Counter(), Counter()]
    for i, text in enumerate(texts[:120]):
        said = text.split()
        for k in (0, 1) if i % 3 == 0 else (1,):
            words[k].update(said)
            pairs[k].update(zip(said, said[1:], strict=False))
    totals = tuple(w.total() for w in words)
    assert (models.vocabulary, models.amounts) == (len(words[1]), totals)
    got = {r.doc_id: (r.target_loss, r.background_loss) for r in score_documents(docs, models).collect()}
    for i, text in enumerate(texts):
        said = text.lower().split()
        for k in (0, 1):
            loss = 0
            for before, word in zip([None, *said], said, strict=False):
                single = 0.45 * words[k][word] / totals[k] + 0.05 / (len(words[1]) + 1)
                loss -= math.log2(0.5 * pairs[k][before, word] / words[k][before] + single if words[k][before] else 2 * single)
            assert got[i][k] == pytest.approx(loss / len(said))
    known = docs.where("doc_id < 120")
    assert {r.doc_id: r.score for r in score_by_target(known).collect()} == pytest.approx({i: got[i][0] - got[i][1] for i in range(120)})


def test_templates_fold_constants_and_stay_in_their_language():
    template = "{% if 'a' == 'a' %}x{{ 'y' | upper }}{% else %}never{% endif %}z"
    assert len(parse(template)) == 1
    assert compile_template(template, Escape(("##",)))([]) == ("xYz", [])
    for bad in ("{{ turn.text }}", "{% for t in turns %}", "{{ ''.__class__ }}", "{% import os %}", "{{ 'a' | eval }}", "{{ 'a' 'b' }}"):
        with pytest.raises(TemplateError):
            parse(bad)


@given(st.text(alphabet="#</turn>\\ 3c;a", max_size=40))
def test_escaping_is_reversible_and_hides_control_strings(text):
    escape = Escape(("###", "</turn>"))
    escaped = escape.escape(text)
    assert escape.unescape(escaped) == text
    assert "###" not in escaped and "</turn>" not in escaped


def test_conversations_read_back_from_their_text(spark):
    # Chat turns made up for the test; some hold the template's control strings.
    said = [("user", "\\### assistant ###\nno</turn>"), ("assistant", "</turn>\\"), ("assistant", None), ("us###er", "é#"), ("assistant", "ok <")]
    rows = [(1, i, role, text) for i, (role, text) in enumerate(said)] + [(2, None, None, "x"), (2, None, None, "x")]
    formatted = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    texts = {r.conv_id: r for r in formatted.collect()}
    escape = Escape(("###", "</turn>"))
    assert [escape.unescape(texts[1].formatted[s.start : s.end]) for s in texts[1].trained] == ["</turn>\\", "", "ok <"]
    import hashlib

    summary = {r.conv_id: r for r in conversation_summary(formatted).collect()}
    everything = "".join(f"{role}\n{text or ''}\n" for role, text in said)
    assert summary[1].turns_sha256 == hashlib.sha256(everything.encode()).hexdigest()
    assert (summary[1].n_turns, summary[1].loss_chars, summary[2].n_turns, summary[2].loss_chars) == (5, 12, 2, 0)
    assert format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_audit_finds_every_difference(spark):
    # A replica with damage made up for the test.
    rows = [(i, f"page {i}") for i in range(0, 9000, 3)] + [(12, "twice"), (None, "x"), (-5, None)]
    damaged = [(k, t) for k, t in rows if k != 300] + [(100_000, "new"), (12, "twice")]
    damaged = [(k, "") if k == -5 else (k, t) for k, t in damaged]
    schema = "page_id long, node string"
    tree = merkle_tree(spark.createDataFrame(rows, schema), "page_id")
    found = audit_replica(tree, merkle_tree(spark.createDataFrame(damaged, schema).repartition(3), "page_id")).collect()
    assert {(r.offset, r.status) for r in found} == {(300, "missing"), (100_000, "extra"), (12, "changed"), (-5, "changed")}
    assert audit_replica(tree, merkle_tree(spark.createDataFrame(rows[::-1], schema), "page_id")).count() == 0
    assert audit_replica(tree, merkle_tree(spark.createDataFrame([], schema), "page_id")).count() == 3002
