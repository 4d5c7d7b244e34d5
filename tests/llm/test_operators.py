"""The corpus operators on small built tables with odd rows, against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerkit.llm import (decontamination, language_model, ngram_join, packing, pii, quality, queries, repeats, text, toxicity,
                           url_filter, vector_search)
from ledgerkit.llm.components import connected_components
from ledgerkit.llm.tokens import Encoder

DOCS = "doc_id long, text string, score string"
RANDOM = random.Random(7)
VOCABULARY = ["".join(RANDOM.choices("abcdefgh", k=RANDOM.randint(2, 7))) for _ in range(400)]


def prose(words: int) -> list[str]:
    return RANDOM.choices(VOCABULARY, k=words)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up texts: NULL, empty, blank, repeated, very long; with a column named like a result."""
    long = " ".join(prose(30_000))
    texts = [None, "", " \n\t", "one", "one", "Ünï cödé  ñ", long, long, "x " * 500]
    return spark.createDataFrame([(i, t, "?") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_words_follow_their_pattern():
    texts = ["The cat\tsat", "", None, "a", "b c\x0b", "é É"]
    found = text.words(pa.array(texts))
    plain = [[w.lower() for w in re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode())] for t in texts]
    assert np.diff(found.first).tolist() == [len(p) for p in plain]
    flat = list(itertools.chain(*plain))
    assert len(set(zip(found.hash.tolist(), flat))) == len(set(flat)) == len(set(found.hash.tolist()))


def test_encoder_agrees_with_the_tokenizer(tokenizer):
    texts = ["It's don't 'S 12345 a1b2", "<|endoftext|> x<|startoftext|>", "é É ÷ß ÿ", "漢字 mixed漢字,ok", "a\xa0b\x85c",
             "!!! ?! a!!b", "", None, "\x00\x1f x\x7fy", "THE the The", "ΑΣ ΟΔΟΣ İ", "🙂🙂 a🙂"]
    ids, first = Encoder(tokenizer).encode(pa.array(texts))
    plain = Tokenizer.from_file(tokenizer)
    for t, a, b in zip(texts, first, first[1:]):
        assert ids[a:b].tolist() == plain.encode(t or "", add_special_tokens=False).ids, t


def test_closest_fill_is_the_best_subset():
    for _ in range(50):
        items = RANDOM.choices(range(1, 40), k=8)
        counts = {n: items.count(n) for n in items}
        best = max(s for k in range(9) for c in itertools.combinations(items, k) if (s := sum(c)) <= 100)
        taken = packing.closest_fill(100, counts)
        assert sum(n * c for n, c in taken.items()) == best and all(c <= counts[n] for n, c in taken.items())


def test_packing_keeps_every_id(odd_docs, no_docs, tokenizer):
    rows = packing.pack_documents(odd_docs, tokenizer, window=64, pool=512).toPandas()
    plain = Tokenizer.from_file(tokenizer)
    for row in odd_docs.collect():
        own = rows[rows.doc_id == row.doc_id].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), np.uint32).tolist()
        assert ids == plain.encode(row.text or "", add_special_tokens=False).ids + [1]
    assert all(n & (n - 1) == 0 for n in rows.groupby("sequence_id").length.sum())
    assert packing.pack_documents(no_docs, tokenizer).isEmpty()


def test_replaced_words_do_not_hide_a_benchmark_item(spark, odd_docs, no_docs):
    item = prose(20)
    changed = [w if i % 6 else "zzz" for i, w in enumerate(item)]
    docs = spark.createDataFrame([(100, " ".join(prose(50) + changed + prose(9)), ""), (101, " ".join(prose(80)), "")], DOCS).union(odd_docs)
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short")], "item_id long, text string")
    found = decontamination.find_overlaps(docs, items).collect()
    assert [(r.doc_id, r.item_id, r.start, r.matched) for r in found] == [(100, 1, 50, 16)]
    assert decontamination.drop_contaminated(docs, items).count() == docs.count() - 1
    assert decontamination.find_overlaps(no_docs, items).isEmpty()


def test_near_duplicates_match_brute_force(spark, odd_docs):
    base, rows = prose(300), []
    for i in range(12):
        copy = list(base)
        for _ in range(i):
            copy[RANDOM.randrange(300)] = "new"
        rows.append((100 + i, " ".join(copy), ""))
    rows += [(200 + i, " ".join(base[:n]), "") for i, n in enumerate((4, 5, 8, 9, 40, 48))]
    docs = spark.createDataFrame(rows, DOCS).union(odd_docs)
    sets = {}
    for r in docs.collect():
        w = [x.lower() for x in re.findall(rb"[^\x20\x09-\x0D]+", (r.text or "").encode())]
        sets[r.doc_id] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.group_documents(docs).collect()}
    assert found == {i: (len(s), group[i]) for i, s in sets.items()}


def test_one_row_stays_of_a_row_repeated_with_its_id(spark):
    a, b = " ".join(prose(60)), " ".join(prose(60))
    docs = spark.createDataFrame([(1, a, ""), (1, a, ""), (2, a, ""), (3, b, ""), (4, None, ""), (4, None, "")], DOCS)
    assert sorted(r.doc_id for r in ngram_join.one_of_each(docs).collect()) == [1, 3, 4]


@pytest.mark.parametrize("hot", [repeats.HOT, 0])
def test_repeated_passages_match_brute_force(spark, odd_docs, monkeypatch, hot):
    monkeypatch.setattr(repeats, "HOT", hot)
    passage = " ".join(prose(120))
    rows = [(100, "a " + passage + " b", ""), (101, "c " + passage[:450], ""), (102, passage[:399], "")]
    docs = spark.createDataFrame(rows, DOCS).union(odd_docs.filter("doc_id < 6 or doc_id = 8"))
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    seen = [t[i : i + 400] for t in texts.values() for i in range(len(t) - 399)]
    for r in repeats.remove_repeats(docs).collect():
        t = texts[r.doc_id]
        gone = {j for i in range(len(t) - 399) if seen.count(t[i : i + 400]) > 1 for j in range(i, i + 400)}
        assert bytes(r.kept) == bytes(b for j, b in enumerate(t) if j not in gone)


def test_runs_are_compared_in_groups_of_like_size():
    data = np.random.default_rng(5).integers(97, 123, 300_000).astype(np.uint8)
    everything = np.full(1 << 10, 255, np.uint8)
    _, first, _, representative = repeats.suspects(data, everything, np.zeros(1 << 10, np.uint8))
    runs = np.diff(np.append(first, len(data) - repeats.LENGTH + 1))
    size = np.bincount(repeats.group_of(representative, 4), runs, minlength=16)
    assert size.sum() == len(data) - repeats.LENGTH + 1 and size.max() < 1.3 * size.mean()


def test_personal_data_is_found_and_masked(spark, odd_docs, no_docs):
    # Made-up personal data.
    line = "🙂 mail ann.b@mail.example.com, call +1 (017) 555-7713 from 10.0.0.256 or 10.0.0.25, card 4111 1111 1111 1111."
    docs = spark.createDataFrame([(100, line, "")], DOCS).union(odd_docs)
    found = {(r.kind, line[r.start : r.end]) for r in pii.find_spans(docs).collect()}
    assert found >= {("email", "ann.b@mail.example.com"), ("phone", "+1 (017) 555-7713"), ("ip", "10.0.0.25"),
                     ("card", "4111 1111 1111 1111")}
    masked = {r.doc_id: r.text for r in pii.redact(docs).collect()}
    assert masked[100] == "🙂 mail [EMAIL], call [PHONE] from 10.0.0.256 or [IP], card [CARD]."
    assert masked[0] is None and masked[3] == "one"
    assert pii.find_spans(no_docs).isEmpty()


def plain_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Certain spans by kind, with the patterns and checks written out once more."""
    digits = lambda m: re.sub("[^0-9]", "", m)
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15)}
    return {kind: [m.span() for m in re.finditer(pattern, text) if holds(m[0])] for kind, (pattern, holds) in rules.items()}


def test_personal_data_report_matches_brute_force_also_for_repeated_rows(spark, tmp_path):
    # Made-up personal data; ids repeat with the same text, with another one, and are missing.
    texts = ["é ann.b@mail.example.com and 10.0.0.25", "call +1 (017) 555-7713, 4111 1111 1111 1111 or 10.0.0.256", "none", None]
    rows = [(1, texts[0] * 3), (1, texts[0] * 3), (1, texts[1]), (2, texts[1]), (None, texts[0]), (None, texts[0]), (3, texts[2]), (4, texts[3])]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    plain = []
    for i, t in rows:
        spans = plain_spans(t or "")
        listed = ",".join(f"{kind}:{a}:{b}" for kind, found in spans.items() for a, b in found)
        plain.append((i or 0, *map(len, spans.values()), hashlib.sha256(listed.encode()).hexdigest()))
    found = queries.personal_data(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.n_email, r.n_ip, r.n_card, r.n_phone, r.base_sha256) for r in found) == sorted(plain)


def test_masking_keeps_columns_of_any_name(spark):
    docs = spark.createDataFrame([(1, "to ann.b@mail.example.com", "a", "b")], "doc_id long, text string, _found string, _between string")
    assert [tuple(r) for r in pii.redact(docs).collect()] == [(1, "to [EMAIL]", "a", "b")]


def test_no_certain_span_survives_a_failed_match(spark):
    # Made-up personal data, next to digits that belong to no valid match.
    texts = ["call +1 (017) 555-7713 190.0.2.204 now", "no 4111 1111 1111 112 10.0.0.25", "+1 22 10.0.0.25 4111 1111 1111 1111",
             "10.0.0.256 4111-1111-1111-1111 ann.b@mail.example.com"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = {r.doc_id: r.text for r in pii.redact(docs).collect()}
    certain = pii.find_spans(docs).filter("certain").collect()
    assert {r.doc_id for r in certain} == {0, 1, 2, 3}
    assert not [r.value for r in certain if r.value in masked[r.doc_id]]
    assert masked[0] == "call [PHONE] [IP] now"


def test_classifiers_learn_and_score_odd_texts(spark, odd_docs, no_docs):
    # Made-up texts: "vile" marks toxic ones, shouting marks poor ones.
    rows = [(100 + i, " ".join(prose(30) + ["vile"] * (i % 2)).upper() if i % 3 == 0 else " ".join(prose(30) + ["vile"] * (i % 2)), "")
            for i in range(240)]
    docs = spark.createDataFrame(rows, DOCS).union(odd_docs)
    labels = spark.createDataFrame([(100 + i, int(i % 3 > 0), i % 2) for i in range(200)] + [(1, None, None)],
                                   "doc_id long, quality int, toxic int")
    good = {r.doc_id: r.score for r in quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()}
    toxic = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()}
    assert len(good) == len(toxic) == docs.count() and all(0 <= s <= 1 for s in [*good.values(), *toxic.values()])
    assert all((good[100 + i] >= 0.5) == (i % 3 > 0) and (toxic[100 + i] >= 0.5) == bool(i % 2) for i in range(200, 240))
    assert {r.score for r in quality.score_quality(docs, quality.fit_quality(no_docs, labels)).collect()} == {0.5}


def plain_tree(sequences: list[bytes], context: bytes, byte: int) -> float:
    """Probability of a byte under a context tree that is built one decision at a time."""
    depth = language_model.DEPTH
    answer = 1.0
    for bit in range(8):
        seen = [(s[-2 :: -1], s[-1] >> 7 - bit & 1) for s in sequences if s[-1] >> 8 - bit == byte >> 8 - bit]

        def weigh(prefix: bytes) -> tuple[float, float]:
            """Log probability of all outcomes after ``prefix`` (nearest byte first), and that a 1 follows."""
            mine = [one for before, one in seen if before.startswith(prefix)]
            a, b = mine.count(0), mine.count(1)
            own = math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)
            one = (b + 0.5) / (a + b + 1)
            if len(prefix) == depth:
                return own, one
            longer = {before[: len(prefix) + 1] for before, _ in seen if before.startswith(prefix)}
            below = {p: weigh(p) for p in longer}
            whole = np.logaddexp(own, sum(w for w, _ in below.values())) - math.log(2)
            share = math.exp(own - math.log(2) - whole)
            after = context[::-1][: len(prefix) + 1]
            return whole, share * one + (1 - share) * below[after][1] if after in below else one

        one = weigh(b"")[1]
        answer *= one if byte >> 7 - bit & 1 else 1 - one
    return answer


@pytest.mark.parametrize("block", [language_model.BLOCK, 1])
def test_byte_probabilities_match_brute_force_and_add_up_to_one(spark, monkeypatch, block):
    monkeypatch.setattr(language_model, "BLOCK", block)
    sequence, first = language_model.byte_sequences(pa.array(["the cat the dog", None, "then the hat"]))
    at = language_model.own(first)
    depth = language_model.DEPTH
    seen = [bytes(sequence[i : i + depth + 1]) for i in at.tolist()]
    numbers = language_model.grams(sequence)[at].tolist()
    contexts = [b"\n" * depth, b" the ", b"zzthe", b"zzzzz"]
    asked = {int.from_bytes(c[::-1] + bytes([b])): (c, b) for c in contexts for b in range(256)}
    rows = sorted({n: numbers.count(n) for n in [*asked, *numbers]}.items())
    table = spark.createDataFrame(rows, "number long, n long").coalesce(1)
    found = {r.number: 10**r.log for r in language_model.weigh_sequences(table).collect()}
    for c in contexts:
        assert sum(found[n] for n, (context, _) in asked.items() if context == c) == pytest.approx(1)
    for number in [n for n, (_, b) in asked.items() if b in b"et \n~"]:
        assert found[number] == pytest.approx(plain_tree(seen, *asked[number]), rel=1e-5)


def test_language_model_scores_odd_texts(odd_docs, no_docs):
    rows = {r.doc_id: r for r in language_model.score_texts(odd_docs, F.lit(True)).collect()}
    assert rows[0].n_tokens == rows[1].n_tokens == 1 and rows[0].score == rows[1].score < 0
    assert rows[8].n_tokens == rows[8].n_known == 501
    blank = {r.doc_id: r for r in language_model.score_texts(odd_docs, F.lit(False)).collect()}
    assert len(blank) == len(rows) and blank[3].n_known == blank[3].train_tokens == 0
    assert blank[3].score == pytest.approx(-5 * 8 * math.log10(2))  # "one", a space and the end
    assert language_model.score_texts(no_docs, F.lit(True)).isEmpty()


@pytest.mark.parametrize("bits", [language_model.FREQUENT_SEQUENCE, 0])
def test_language_model_scores_repeated_rows_one_by_one(spark, monkeypatch, bits):
    monkeypatch.setattr(language_model, "FREQUENT_SEQUENCE", bits)
    monkeypatch.setattr(language_model, "FREQUENT_WORD", bits)
    rows = [(1, "the cat the dog"), (1, "the cat the dog"), (1, "a hat"), (None, "the hat"), (None, "the hat"), (2, "new words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = language_model.score_texts(docs, ~F.col("doc_id").eqNullSafe(2)).collect()
    seen = [w for i, t in rows if i != 2 for w in [*t.split(), ""]]
    base = lambda t: sum(math.log10((seen.count(w) + 1) / (len(seen) + len(set(seen)) + 1)) for w in [*t.split(), ""])
    plain = sorted((i or 0, len(t.split()) + 1, sum(w in seen for w in [*t.split(), ""]), len(seen), round(base(t), 9)) for i, t in rows)
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 9)) for r in found) == plain
    assert len({(r.doc_id, r.n_tokens, round(r.score, 9)) for r in found}) == 4


def test_search_finds_the_best_products(spark):
    random = np.random.default_rng(3)
    vectors = random.normal(size=(900, 8))
    vectors[100:400] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (1000, [float("nan")] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = vector_search.best_matches(table, table.filter("vec_id % 100 = 0")).toPandas()
    whole = np.floor(vectors.astype(np.float32).astype(float) * 1024)
    for q in range(0, 900, 100):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:10]
        assert found[found.query_id == q].sort_values("rank").vec_id.tolist() == best


def test_blocks_follow_redirects_but_not_past_an_allow(spark):
    pages = spark.createDataFrame([
        (1, "https://bad.test/x", '<link rel="canonical" href="http://alias.test/x">'), (2, "http://ALIAS.test/x?q#f", None),
        (3, "http://good.test/x", '<meta http-equiv="refresh" content="0; url=https://bad.test/x">'), (4, "nowhere", ""),
        (5, None, None), (6, "http://sub.bad.test", "")], "page_id long, url string, html string")
    rules = spark.createDataFrame([("bad.test", "/", "block"), ("good.test", "/", "allow")], "host string, path string, verdict string")
    found = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_pages(pages, rules).collect()}
    assert found == {1: ("bad.test/", "block"), 2: (None, "block"), 3: ("good.test/", "allow"), 4: (None, "allow"),
                     5: (None, "allow"), 6: (None, "allow")}


def test_a_link_speaks_for_its_own_page_only(spark):
    page = "http://site.test/a/index.php"
    tag = '<link rel="canonical" href="{}">'
    pages = spark.createDataFrame([
        (1, page + "?id=1", tag.format("https://bad.test/x?a=1&amp;b=2")), (2, page + "?id=2", ""), (3, page + "?id=3", tag.format("?id=1")),
        (4, "http://site.test/a/b/c", tag.format("../index.php?id=1#top")), (5, "http://site.test/a/d", tag.format("index.php?id=3")),
        (6, page, tag.format("//bad.test/y")), (7, "http://site.test/e", tag.format("mailto:x"))], "page_id long, url string, html string")
    rules = spark.createDataFrame([("bad.test", "/", "block")], "host string, path string, verdict string")
    found = {r.page_id: r.verdict for r in url_filter.judge_pages(pages, rules).collect()}
    assert found == {1: "block", 2: "allow", 3: "block", 4: "block", 5: "block", 6: "block", 7: "allow"}


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()}
    assert found == {**{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 130)}}


def test_components_take_few_shuffles(spark):
    edges = spark.createDataFrame([(0, i) for i in range(1, 40)], "a long, b long")
    spark.sparkContext.setJobGroup("components", "a star")
    connected_components(edges, "a", "b").collect()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup("components") for s in tracker.getJobInfo(job).stageIds}
    assert 0 < len(stages) <= 24


def test_near_duplicates_take_few_shuffles(spark):
    copies = [prose(60) for _ in range(4)]
    docs = spark.createDataFrame([(i, " ".join(copies[i % 4] + [str(i)]), "") for i in range(24)], DOCS)
    spark.sparkContext.setJobGroup("groups", "near copies")
    found = {r.doc_id: r.component_id for r in ngram_join.group_documents(docs).collect()}
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup("groups") for s in tracker.getJobInfo(job).stageIds}
    assert found == {i: i % 4 for i in range(24)}
    assert 0 < len(stages) <= 160


def test_the_bitmap_of_signatures_grows_with_them(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BITMAP_BITS", (15, 30))
    sets = spark.range(2000).selectExpr("id AS key", "transform(sequence(1, 50), i -> xxhash64(id, i)) AS signatures")
    assert 8 * len(ngram_join.with_several(sets, "key").value) >= 2 * 2000 * 50


def test_repeated_rows_have_one_result_each(spark):
    text, other = " ".join(prose(120)), " ".join(prose(120))
    docs = spark.createDataFrame([(1, text, ""), (1, text, ""), (2, other, ""), (None, "short", ""), (None, "short", ""), (2, "x", "")], DOCS)
    found = sorted(((r.doc_id or 0, r.n_bytes, bytes(r.kept).decode()) for r in repeats.remove_repeats(docs).collect()))
    assert found == sorted([(0, 5, "short")] * 2 + [(1, len(text), "")] * 2 + [(2, len(other), other), (2, 1, "x")])
