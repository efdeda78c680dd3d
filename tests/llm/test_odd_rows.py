"""Corpus operators on a few rows built here: nulls, empty tables, clashing columns, ties."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm import (divergence, language, mixing, near_duplicates, neighbours, packing, quotes, ranked_search,
                           repeated_passages, simhash, sketches, url_rules, warc)
from tidewater.session import fresh_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, id string, block int, part string"
PASSAGE = " ".join(f"word{k}" for k in range(40))


def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


OPERATORS = {
    "near": near_duplicates.group_near_duplicates,
    "repeats": repeated_passages.remove_repeats,
    "mix": mixing.mix_sources,
    "mixed": mixing.mixed_documents,
    "pack": lambda df: packing.pack(df, tokenizer()),
    "edits": sketches.compare_with_edits,
    "language": lambda df: language.identify(df, language.fit(df)),
    "simhash": simhash.group_by_simhash,
}


@pytest.fixture
def documents(spark):
    def made(*rows):
        full = [(i, text, lang, source, None, 7, "x", 3, "y") for i, text, lang, source in rows]
        return spark.createDataFrame(full, SCHEMA)
    return made


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(documents, name):
    assert OPERATORS[name](documents()).count() == 0


@pytest.mark.parametrize("name", OPERATORS)
def test_nulls_and_clashing_columns(documents, name):
    rows = [(1, None, None, None), (2, "", "en", "a"), (3, PASSAGE, None, "a"), (4, " \n ", "en", None), (5, PASSAGE, "en", "b")]
    got = OPERATORS[name](documents(*rows))
    ids = {r.doc_id for r in got.select("doc_id").distinct().collect()}
    assert ids == ({3, 5} if name == "mixed" else {1, 2, 3, 4, 5})


def test_repeats_in_one_long_text(documents):
    long = " ".join(f"w{k}" for k in range(60_000))
    rows = [(1, PASSAGE + "  end", None, None), (2, "start\n" + PASSAGE + "  tail", None, None), (3, long, None, None), (3, long, None, None)]
    got = {r.doc_id: (r.text, r.n_removed) for r in repeated_passages.remove_repeats(documents(*rows), block_chars=100_000).collect()}
    assert got == {1: (PASSAGE + "  end", 0), 2: ("start\ntail", 40), 3: (long, 0)}


def test_near_copies_chain_to_the_smallest_id(documents):
    words = PASSAGE.split() * 5
    texts = [" ".join(f"v{k}" if k < 3 * step else w for k, w in enumerate(words)) for step in range(4)]
    got = near_duplicates.group_near_duplicates(documents(*[(9 - i, t, None, None) for i, t in enumerate(texts)], (1, "apart from all", None, None)))
    assert {r.doc_id: (r.component_id, r.kept) for r in got.collect()} == {
        9: (6, False), 8: (6, False), 7: (6, False), 6: (6, True), 1: (1, True)}


def test_every_link_is_found_in_crowded_buckets(documents):
    # Texts made up for this test: a long common template and a few words of their own, in pairs that share about 80 per cent.
    rng = random.Random(5)
    template = [f"t{k}" for k in range(330)]
    texts = []
    for pair in range(150):
        own = [f"p{pair}-{k}" for k in range(34)]
        for side in "ab":
            texts.append(" ".join(template + own + [f"{side}{pair}-{k}" for k in range(rng.choice((44, 45, 46)))]))
    sets = [{tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    group = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group = [group[a] if g == group[b] else g for g in group]
    assert 150 < len(set(group)) < 300
    got = near_duplicates.group_near_duplicates(documents(*[(i, t, None, None) for i, t in enumerate(texts)]))
    assert {r.doc_id: r.component_id for r in got.collect()} == dict(enumerate(group))


def test_mixed_text_ends_at_the_exact_word(documents):
    mixed = mixing.mixed_documents(documents((1, "  a b\tc  d", None, "s")), share=1.5, most=2.0, n_chars="n_chars").collect()
    assert sorted((r.text, r.n_chars) for r in mixed) == [("  a b", 5), ("  a b\tc  d", None)]


def test_sequences_join_pieces(documents):
    pieces = packing.pack(documents(*[(i, PASSAGE, None, None) for i in range(5)]), tokenizer(), window=64)
    whole = packing.sequences(pieces).orderBy("sequence_id").collect()
    assert all(r.length == 64 for r in whole[:-1]) and all(len(r.ids) == 4 * r.length for r in whole)


def test_very_long_white_space_is_packed(documents):
    text = "a" + " " * 1_000_000 + "b" + "\n " * 20_000
    pieces = packing.pack(documents((1, text, None, None)), tokenizer(), window=1 << 22).collect()
    assert pieces[0].ids == np.array([*Tokenizer.from_file(tokenizer()).encode(text, add_special_tokens=False).ids, 0], "<u4").tobytes()


def test_globs_stay_in_their_part(spark):
    rules = [url_rules.Rule("b.org", "/x", False), url_rules.Rule("org", "/", True)]
    urls = ["http://a.b.org/xy", "http://c.com/b.org/x", "http://ab.org/x", "no url", None, "http://" + "a" * 90_000 + ".b.org/x?q"]
    got = url_rules.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules, default_allow=False).collect()
    assert [(r.rule, r.verdict) for r in got] == [
        ("b.org/x", "block"), (None, "block"), ("org/", "allow"), (None, "block"), (None, "block"), ("b.org/x", "block")]


def test_archive_gives_records_back(spark):
    pages = spark.createDataFrame([(1, "http://a/\r\n", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None)], "page_id long, url string, html string")
    path = fresh_path(spark, "archive-test")
    warc.write_archive(pages, path, captured="2024-01-31T00:00:00Z", min_bytes=1)
    payloads, records = warc.read_archive(spark, path)[1].count(), warc.full_records(spark, path).collect()
    assert payloads == 2 and sorted(r.payload.decode() for r in records) == ["", "<p>é</p>", "<p>é</p>"]
    for r in records:
        head, block = bytes(r.record).split(b"\r\n\r\n", 1)
        assert f"Content-Length: {len(block) - 4}".encode() in head and block.endswith(b"\r\n\r\n")


def test_nearest_handles_odd_vectors(spark):
    rows = [(100, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 0.0]), (4, None), (5, [None, 1.0]), (6, [float("nan"), 1.0]), (7, [1.0]), (8, [0.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(vectors, vectors.where("vec_id = 100"), k=2).collect()
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in got] == [(100, 1, 1, 0.0), (100, 2, 2, 0.0)]
    assert neighbours.nearest(vectors.limit(0), vectors).count() == 0


def test_quotes_link_replies(spark):
    # Messages made up for this test.
    sent = [(1, "Shall we meet?\nOn Monday."), (2, "> Shall we  MEET?\n> On Monday.\nYes."),
            (3, "> > Shall we meet?\n> Yes.\nWhere?"), (4, None), (5, "> never written\nHello")]
    got = quotes.rebuild_conversations(spark.createDataFrame(sent, "message_id long, text string")).orderBy("conversation", "depth").collect()
    assert [tuple(r) for r in got] == [(1, 0, 1, None, "Shall we meet?\nOn Monday."), (1, 1, 2, 1, "Yes."), (1, 2, 3, 2, "Where?"),
                                       (4, 0, 4, None, None), (5, 0, 5, None, "Hello")]
    assert quotes.rebuild_conversations(spark.createDataFrame([], "message_id long, text string")).where(F.lit(True)).count() == 0


def test_quotes_of_common_lines_stay_in_their_conversation(spark):
    # Messages made up for this test: the second conversation repeats the first, and many write the same thanks.
    sent = [(1, "Is it open?"), (2, "> Is it open?\nThanks!"), (3, "> > Is it open?\n> Thanks!\nBye."),
            (11, "Is it open?"), (12, "> Is it open?\nThanks!"), (13, "Other news"), (14, "> Other news\nThanks!"),
            (15, "> > Is it open?\n> Thanks!\nBye."), (16, "> Thanks!\nWelcome."), (17, "Thanks!\nSee you."), (18, "> Thanks!\n> See you.\nYes."),
            (19, "> Yes.\nYes.")]
    links = quotes.reply_links(spark.createDataFrame(sent, "id long, text string").repartition(5))
    assert {r.id: r.reply_to for r in links.collect()} == {2: 1, 3: 2, 12: 11, 14: 13, 15: 12, 16: 14, 18: 17, 19: 18}


def test_a_line_in_many_messages_keeps_its_latest_writer(spark):
    # Messages made up for this test.
    sent = spark.range(1, 4001).select("id", F.expr("if(id % 2 = 1, 'Thanks!', '> Thanks!\\nWelcome.')").alias("text"))
    links = quotes.reply_links(sent)
    assert links.count() == 2000 and links.where("reply_to != id - 1").count() == 0


def test_messages_without_an_id_are_kept(spark):
    # Messages made up for this test.
    got = quotes.rebuild_conversations(spark.createDataFrame([(None, "> Hello\nAlone"), (1, "Hello")], "message_id long, text string"))
    assert {tuple(r) for r in got.collect()} == {(None, 0, None, None, "Alone"), (1, 0, 1, None, "Hello")}


def test_close_fingerprints_chain(spark, documents):
    # Fingerprints in steps of two bits, one apart from them, and a very long text.
    values = [(0b0,), (0b11,), (0b1111,), (0b111111 | 1 << 63,), (1 << 40,), (0xFF00FF00FF00FF00 - (1 << 64),)]
    values = [(v - (1 << 64) if v >= 1 << 63 else v,) for v, in values]
    links = {frozenset((r.a, r.b)) for r in simhash._links(spark.createDataFrame(values, "value long")).collect()}
    by_bits = {frozenset((a, b)) for a, in values for b, in values if a != b and ((a ^ b) & (2**64 - 1)).bit_count() <= 2}
    assert links <= by_bits and {v for link in links for v in link} == {0b0, 0b11, 0b1111, 1 << 40}
    long = " ".join(f"w{k}" for k in range(60_000))
    got = simhash.group_by_simhash(documents((3, long, None, None), (2, long, None, None), (5, None, None, None), (4, "  ", None, None)))
    assert {r.doc_id: r.component_id for r in got.collect()} == {2: 2, 3: 2, 4: 4, 5: 4}


def test_sources_without_common_terms(documents):
    shared = [(i, "alpha Beta beta", "en", "a") for i in range(10)]
    got = divergence.audit_sources(documents(*shared, (10, None, "en", None), (11, "gamma", None, "a")))
    found = {(r.lang, r.source, r.part, r.item): (r.value, r["rank"]) for r in got.collect()}
    # Shares of alpha and beta: 12 and 22 of 34 for source a and the language, one half each for the source without terms.
    far = sum((p - 500_000_001)**2 // (p + 500_000_001) for p in (1 + 12 * 10**9 // 34, 1 + 22 * 10**9 // 34))
    assert found == {("en", "a", "pair", ""): (far, 1), ("en", "", "pair", "a"): (far, 1)}
    assert divergence.audit_sources(documents()).count() == 0


def test_search_of_odd_documents(spark, documents):
    items = spark.createDataFrame([(1, "Red fish"), (1, "blue"), (2, None), (3, "absent"), (None, "red")], "item_id long, text string")
    index = ranked_search.build_index(documents((9, "red RED", None, None), (8, "red red", None, None), (7, None, None, None), (6, "-", None, None),
                                                (5, "a blue fish " * 30_000, None, None), (None, "red", None, None)))
    got = ranked_search.search(index, items).collect()
    assert [(r.item_id, r["rank"], r.doc_id) for r in sorted(got, key=lambda r: r["rank"])] == [(1, 1, 5), (1, 2, 8), (1, 3, 9)]
    assert ranked_search.search(ranked_search.build_index(documents()), items).count() == 0


def test_shingles_of_all_documents_are_counted(documents):
    some = documents(*[(i, f"a{i} b{i} c{i}", None, None) for i in range(40)]).selectExpr("doc_id AS id", "text")
    assert near_duplicates._frequencies(some, 3, True).sum() == 40
