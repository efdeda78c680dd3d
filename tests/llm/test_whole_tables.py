"""Corpus jobs on the small tables, against plain Python over the same rows."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from tokenizers import Tokenizer

from tidewater.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def result(df) -> list[dict]:
    return [r.asDict() for r in df.collect()]


def test_url_verdicts(spark, folder):
    rules = {"org/": True, "example.org/es/": False, "example.org/en/1": False, "com/fr/": True, "com/de/": False}

    def judged(url):
        if url is None or "://" not in url:
            return "", "", None, "allow"
        rest = re.split(r"[?#]", url.split("://", 1)[1])[0]
        host, slash, path = rest.partition("/")
        host, path = re.sub("[A-Z]", lambda m: m[0].lower(), host), slash + path
        fits = [r for r in rules if f".{host}".endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/"):])]
        rule = max(fits, key=len, default=None)
        return host, path, rule, "allow" if rules.get(rule, True) else "block"

    expected = sorted((p["page_id"], *map(str, judged(p["url"]))) for p in rows(folder, "pages"))
    got = sorted((r["page_id"], r["host"], r["path"], str(r["rule"]), r["verdict"])
                 for r in result(queries.run_url_verdicts(spark, folder)))
    assert got == expected


def test_near_duplicates(spark, folder):
    docs = {d["doc_id"]: WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), d["text"] or "")) for d in rows(folder, "documents")}
    sets = {i: {tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if w else set() for i, w in docs.items()}
    holders, group = defaultdict(set), {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, s in sets.items():
        for j in set().union(*(holders[x] for x in s)):
            common = len(s & sets[j])
            if 100 * common >= 85 * (len(s) + len(sets[j]) - common):
                a, b = sorted((root(i), root(j)))
                group[b] = a
        for x in s:
            holders[x].add(i)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in result(queries.run_near_duplicates(spark, folder))}
    assert got == {i: (len(s), root(i), root(i) == i) for i, s in sets.items()}


def test_repeats_removed(spark, folder):
    docs = {d["doc_id"]: WORD.findall(d["text"] or "") for d in rows(folder, "documents")}
    first = {}
    for i, words in sorted(docs.items()):
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k:k + 13]), i)
    expected = {}
    for i, words in docs.items():
        lost = {k + j for k in range(len(words) - 12) if first[tuple(words[k:k + 13])] < i for j in range(13)}
        left = " ".join(w for k, w in enumerate(words) if k not in lost)
        expected[i] = (len(words), len(lost), hashlib.sha256(left.encode()).hexdigest())
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in result(queries.run_repeats_removed(spark, folder))}
    assert got == expected


def test_source_mix(spark, folder):
    docs = {d["doc_id"]: d for d in rows(folder, "documents")}
    sizes = {i: len(WORD.findall(d["text"] or "")) for i, d in docs.items()}
    total = defaultdict(int)
    for i, d in docs.items():
        total[d["source"]] += sizes[i]
    order = sorted(total, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    target, free, left = {}, set(order), 1.5 * sum(total.values())
    while free:
        share = left / sum(weight[s] for s in free)
        full = {s for s in free if share * weight[s] > 2 * total[s]}
        if not full:
            target |= {s: share * weight[s] for s in free}
            break
        target |= {s: 2.0 * total[s] for s in full}
        left -= sum(target[s] for s in full)
        free -= full
    got, taken = result(queries.run_source_mix(spark, folder)), defaultdict(int)
    assert sorted(r["doc_id"] for r in got) == sorted(docs)
    for r in got:
        source = docs[r["doc_id"]]["source"]
        assert (r["size"], r["source_size"]) == (sizes[r["doc_id"]], total[source])
        assert r["target"] == pytest.approx(target[source])
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[source] += r["taken"]
    assert all(abs(taken[s] - target[s]) <= 0.5 + 1e-6 for s in order)
    assert sorted(map(str, got)) == sorted(map(str, result(queries.run_source_mix(spark, folder))))


def test_packed_pieces(spark, folder):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {d["doc_id"]: [*tokenizer.encode(d["text"] or "", add_special_tokens=False).ids, 0] for d in rows(folder, "documents")}
    got = result(queries.run_packed_pieces(spark, folder))
    pieces, windows = defaultdict(list), defaultdict(list)
    for r in got:
        assert r["doc_tokens"] == len(ids[r["doc_id"]])
        part = ids[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        assert r["ids_crc32"] == zlib.crc32(np.array(part, "<u4").tobytes())
        pieces[r["doc_id"]].append((r["start"], r["length"]))
        windows[r["sequence_id"]].append((r["offset"], r["length"]))
    for spans, whole in [*((pieces[i], len(x)) for i, x in ids.items()), *((w, None) for w in windows.values())]:
        at = 0
        for start, length in sorted(spans):
            assert start == at and length > 0
            at += length
        assert at == whole or whole is None and at <= 1024
    assert len(windows) == -(-sum(map(len, ids.values())) // 1024)


def test_web_archive(spark, folder):
    pages = {p["page_id"]: (p["html"] or "").encode() for p in rows(folder, "pages")}
    last = {html: i for i, html in sorted(pages.items())}
    got = {r["page_id"]: tuple(r.values())[1:] for r in result(queries.run_web_archive(spark, folder))}
    assert got == {i: (len(h), base64.b32encode(hashlib.sha1(h).digest()).decode(), "response" if last[h] == i else "revisit",
                       None if last[h] == i else last[h]) for i, h in pages.items()}


def test_languages(spark, folder):
    docs = {d["doc_id"]: d for d in rows(folder, "documents")}
    got = result(queries.run_languages(spark, folder))
    assert sorted(r["doc_id"] for r in got) == sorted(docs)
    right = []
    for r in got:
        doc = docs[r["doc_id"]]
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1)
        assert 0 <= r["score"] <= 1
        assert (r["lang_pred"] == "und") == (not any(c.isalpha() for c in doc["text"] or ""))
        if r["held_out"] and doc["lang"] and r["lang_pred"] != "und":
            right.append(r["lang_pred"] == doc["lang"])
    assert len(right) > 200 and np.mean(right) > 0.97


def digests_of(fingerprint: str) -> set[int]:
    """All digests that a fingerprint gives away, with nothing left over."""
    found = set()
    for table in fingerprint.split(";"):
        cells = [[0, 0, 0] if c == "-" else [int(c.split(":")[0]), *(int(x, 16) for x in c.split(":")[1:])] for c in table.split(" ")]
        bits = (len(cells) // 3).bit_length() - 1
        check = lambda digest: xxhash.xxh64_intdigest(digest.to_bytes(8, "little"), seed=42)
        while single := next((c for c in cells if c[0] == 1 and check(c[1]) == c[2]), None):
            digest = single[1]
            found.add(digest)
            for row in range(3):
                bit = 3 * sum(range(2, bits)) + row * bits
                cell = cells[row * 2**bits + (digest >> bit) % 2**bits]
                cell[:] = cell[0] - 1, cell[1] ^ digest, cell[2] ^ check(digest)
        assert not any(map(any, cells))
    return found


def test_fingerprints(spark, folder):
    docs = {d["doc_id"]: d["text"] or "" for d in rows(folder, "documents")}
    order = sorted(docs, reverse=True)
    after = dict(zip(order, order[1:] + order[:1], strict=True))
    like = lambda a, b: len(set(a.split("\n")) & set(b.split("\n"))) / len(set(a.split("\n")) | set(b.split("\n")))
    got, prints = {r["doc_id"]: r for r in result(queries.run_fingerprints(spark, folder))}, {}
    assert got.keys() == docs.keys()
    for i, text in docs.items():
        r, half = got[i], len(text) // 2
        edited = text[:len(text) - half] + docs[after[i]][:half]
        assert (r["n_chars"], r["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert r["near_edited"] == pytest.approx(like(text, edited))
        assert r["near_next"] == pytest.approx(like(text, docs[after[i]]))
        assert prints.setdefault(text, r["fingerprint"]) == r["fingerprint"]
        assert prints.setdefault(edited, r["edited_fingerprint"]) == r["edited_fingerprint"]
        own, other, following = map(digests_of, (r["fingerprint"], r["edited_fingerprint"], got[after[i]]["fingerprint"]))
        assert r["near_edited"] == pytest.approx(len(own & other) / len(own | other))
        assert r["near_next"] == pytest.approx(len(own & following) / len(own | following))


def test_nearest_vectors(spark, folder):
    usable = lambda v: v and None not in v and np.isfinite(v).all() and any(v)
    vectors = {r["vec_id"]: np.array(r["embedding"]) for r in rows(folder, "embeddings") if usable(r["embedding"])}
    ids, got, hits = np.array(list(vectors)), defaultdict(list), []
    for r in result(queries.run_nearest_vectors(spark, folder)):
        assert r["score"] == pytest.approx(np.linalg.norm(vectors[r["query_id"]] - vectors[r["vec_id"]]), abs=1e-12)
        got[r["query_id"]].append((r["rank"], r["score"], r["vec_id"]))
    assert sorted(got) == sorted(i for i in vectors if i % 100 == 0)
    for query, found in got.items():
        distance = np.array([np.linalg.norm(vectors[query] - vectors[i]) for i in ids])
        best = [int(ids[k]) for k in np.lexsort((ids, distance)) if ids[k] != query][:10]
        found.sort()
        assert [f[0] for f in found] == list(range(1, 11))
        assert found == sorted(found, key=lambda f: f[1:])
        hits.append(len(set(best) & {f[2] for f in found}) / 10)
    assert np.mean(hits) >= 0.9


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_simhash_groups(spark, folder):
    prints = {}
    for d in rows(folder, "documents"):
        words = WORD.findall(lowered(d["text"]))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
        prints[d["doc_id"]] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    ids = np.array(sorted(prints))
    value = np.array([prints[i] for i in ids], np.uint64)
    close, group = np.bitwise_count(value[:, None] ^ value) <= 2, ids
    while (lower := np.where(close, group, ids.max()).min(axis=1)).tolist() != group.tolist():
        group = lower
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in result(queries.run_simhash_groups(spark, folder))}
    assert got == {i: (f"{prints[i]:016x}", g) for i, g in zip(ids.tolist(), group.tolist(), strict=True)}


def test_source_divergence(spark, folder):
    used, whole, documents, expected = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter), set()
    for d in rows(folder, "documents"):
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered(d["text"]))
        used[d["lang"] or "", d["source"] or ""].update(terms)
        whole[d["lang"] or ""].update(terms)
        documents[d["lang"] or ""].update(set(terms))
    ranked = lambda values, part: {(part, item, -value, k + 1) for k, (value, _, item) in enumerate(sorted((-v, i.encode(), i) for i, v in values.items()))}
    for lang, total in whole.items():
        kept = [t for t in total if documents[lang][t] >= 10]

        def shares(times):
            n = sum(times[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (times[t] + 2) // n for t in kept}

        far = lambda p, q: (p - q)**2 // (p + q)
        share, base = {s: shares(times) for (of, s), times in used.items() if of == lang}, shares(total)
        for source, p in share.items():
            pairs = {other: sum(far(p[t], q[t]) for t in kept) for other, q in share.items() if other != source}
            terms = {t: far(p[t], base[t]) for t in kept if used[lang, source][t] and p[t] > base[t]}
            expected |= {(lang, source, *r) for r in ranked(pairs, "pair")} | {(lang, source, *r) for r in ranked(terms, "term") if r[-1] <= 10}
    got = [tuple(r[c] for c in ("lang", "source", "part", "item", "value", "rank")) for r in result(queries.run_source_divergence(spark, folder))]
    assert len(got) == len(expected) and set(got) == expected


def test_ranked_search(spark, folder):
    terms = lambda text: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered(text)))
    docs = {d["doc_id"]: terms(d["text"]) for d in rows(folder, "documents")}
    n, length, held = sum(map(bool, docs.values())), sum(c.total() for c in docs.values()), Counter(t for c in docs.values() for t in c)
    damping = {i: 8 * (10 + 90 * c.total() * n // length) for i, c in docs.items()}
    expected = set()
    for item in rows(folder, "benchmark"):
        scores = Counter()
        for term in terms(item["text"]):
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * held[term] + 1)))
            scores.update({i: weight * (10**9 * c[term] // (1000 * c[term] + damping[i])) for i, c in docs.items() if c[term]})
        best = sorted((-score, i) for i, score in scores.items() if score)[:10]
        expected |= {(item["item_id"], k + 1, i, -score) for k, (score, i) in enumerate(best)}
    assert sorted(tuple(r.values()) for r in result(queries.run_ranked_search(spark, folder))) == sorted(expected)
