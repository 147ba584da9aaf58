from __future__ import annotations

import re
from collections import Counter, defaultdict

import pyarrow as pa

from tessera.llm import source_divergence as sd
from tessera.llm.perfect_hash import PerfectHash

SCHEMA = "text string, lang string, source string, rank int, n bigint"
TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def plain_audit(rows, min_docs=3, top=200):
    """The same audit with dictionaries, over (text, lang, source)."""
    docs = [("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""), lang or "", source or "") for text, lang, source in rows]
    seen, used = defaultdict(Counter), defaultdict(Counter)
    for text, lang, _ in docs:
        seen[lang].update(set(TERM.findall(text)))
    kept = {lang: [t for t, n in terms.items() if n >= min_docs] for lang, terms in seen.items()}
    for text, lang, source in docs:
        used[lang, source].update(t for t in TERM.findall(text) if seen[lang][t] >= min_docs)

    def share(counts, lang):
        total = sum(counts.values()) + len(kept[lang])
        return {t: 1 + 10**9 * (counts[t] + 1) // total for t in kept[lang]}

    out = []
    for lang, source in used:
        whole = share(sum((c for (other, _), c in used.items() if other == lang), Counter()), lang)
        p = share(used[lang, source], lang)
        pair = []
        for other_lang, other in used:
            if other_lang == lang and other != source:
                q = share(used[lang, other], lang)
                pair.append((-sum((p[t] - q[t]) ** 2 // q[t] for t in kept[lang]), other))
        term = [(-((p[t] - whole[t]) ** 2 // whole[t]), t) for t in kept[lang] if used[lang, source][t] and p[t] > whole[t]]
        for part, found in (("pair", pair), ("term", term)):
            ranked = sorted(found, key=lambda x: (x[0], x[1].encode()))
            out += [(lang, source, part, item, -value, i + 1) for i, (value, item) in enumerate(ranked) if part == "pair" or i < top]
    return sorted(out)


def test_equals_plain_counting(spark):
    # made-up texts; the last language keeps no term, one source has none
    rows = [("Alpha beta, GAMMA-delta é É 日本 x1y", "en", s) for s in "aabc"] + [("beta beta gamma \x00 x", "en", "b"), ("beta É 日本", "en", None)]
    rows += [("", "en", "empty"), (None, "en", "a"), ("uno dos", "es", "a"), ("uno tres", "es", "b"), ("solo", None, "a"), (None, None, None)]
    rows += [(f"word{'abcdefghij'[i % 10]} " * (i % 7) + "the", "de", f"site{i % 4}") for i in range(60)]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], SCHEMA)
    assert sorted(map(tuple, sd.source_divergence(docs).collect())) == plain_audit(rows)
    assert sorted(map(tuple, sd.source_divergence(docs, min_docs=1, top_terms=2).collect())) == plain_audit(rows, 1, 2)
    assert sd.source_divergence(docs.limit(0)).collect() == []


def test_small_shards_and_passes_count_the_same(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet").selectExpr(
        "coalesce(lang, '') lang", "coalesce(source, '') source", "coalesce(text, '') text")
    whole = sorted(map(tuple, sd.count_kept_terms(docs)[1].collect()))
    assert whole == sorted(map(tuple, sd.count_kept_terms(docs, pass_bytes=40_000, shard_terms=400)[1].collect()))


def test_documents_equal_plain_counting(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet").select("text", "lang", "source").collect()
    assert sorted(map(tuple, sd.document_sources(spark, f"{data_dir}/odd").collect())) == plain_audit(docs)


def test_long_texts_in_pieces(monkeypatch):
    monkeypatch.setattr(sd, "PIECE", 5)
    found = [t for terms in sd._term_lists("Ab cde  fghijklm 1 été n".encode()) for t in terms]
    assert found == [b"ab", b"cde", b"fghijklm", "été".encode(), b"n"]


def test_perfect_hash_gives_each_key_a_slot_and_strangers_none():
    for n in (0, 1, 2, 1000, 20_000):
        keys = pa.array([f"k{i}".encode() for i in range(n)], pa.binary())
        made = PerfectHash.build(keys)
        assert sorted(made.find(keys).tolist()) == list(range(n))
        assert made.keys.take(pa.array(made.find(keys))).equals(keys)
        assert set(made.find(pa.array([b"other", b"", b"k-1"], pa.binary()))) == {-1}
