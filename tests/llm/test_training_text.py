"""Operators on training text against brute-force versions and exact round trips, over small rows made up here."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import decontaminate, jaccard, licenses, linecrf, linededup, merkle, mixing, surrogates, tokencounts, tokenfiles
from ledgerlake.llm.huffman import Codebook, code_lengths, pack, unpack

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def made_up_texts():
    """Texts of invented words: plain ones, near copies, repeats, and odd ones (null, empty, blank, one long word)."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice(["an", "Tho", "é", "ring", "st", "x"]) for _ in range(rng.randint(1, 4)))
    texts = [None, "", " \n\t ", "one", "two words", "A b C d e", "a B c d E", "z" * 3000]
    for _ in range(25):
        words = [word() for _ in range(rng.randint(5, 120))]
        texts.append(" ".join(words) + "\nSame closing line.")
        words[rng.randrange(len(words))] = "changed"
        texts += [" ".join(words) + "\n  same CLOSING line. ", texts[-1]]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 9 == 0 else "en", None if i % 7 == 0 else f"s{i % 4}", len(t or "")) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).withColumn("n_words", F.lit("clash")).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]


def low(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_passages_match_brute_force(spark, docs, empty):
    texts = made_up_texts()
    items = [(0, " ".join((texts[20] or "").split()[:14])), (1, "Two WORDS!"), (2, None), (2, "..."), (None, "one"), (1, "Two WORDS!")]
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low(t))
    windows = {}
    for item, text in items:
        w = split(text)
        for i in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).update([] if item is None else [str(item)])
    got = {r.doc_id: r for r in decontaminate.find_benchmark_passages(docs, bench).collect()}
    for i, text in enumerate(texts):
        w, hit, found = split(text), set(), set()
        for window, owners in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= owners
        assert (got[i].n_words, got[i].n_hit, got[i].item_ids) == (len(w), len(hit), sorted(found))
    kept = decontaminate.remove_contaminated(docs, bench)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if r.n_hit == 0}
    left = decontaminate.find_benchmark_passages(decontaminate.cut_passages(docs, bench), bench)
    assert left.where("n_hit > 0 and array_contains(item_ids, '0')").count() == 0
    assert decontaminate.find_benchmark_passages(empty, bench).count() == 0
    assert decontaminate.find_benchmark_passages(docs, bench.limit(0)).where("n_hit > 0").count() == 0


def test_several_passes_over_a_large_benchmark_change_nothing(spark, docs, monkeypatch):
    bench = docs.where("doc_id > 10 and doc_id % 5 = 0").select(F.col("doc_id").alias("item_id"), "text")
    want = decontaminate.find_benchmark_passages(docs, bench)
    monkeypatch.setattr(decontaminate, "BROADCAST_BYTES", 2000)
    assert decontaminate.find_benchmark_passages(docs, bench).exceptAll(want).count() == 0


def test_common_lines_go_and_come_back(docs, empty):
    key = lambda line: low(line.strip(" \t\n\x0b\x0c\r"))
    texts = made_up_texts()
    counts = Counter(k for t in texts for k in {key(line) for line in (t or "").split("\n")})
    held = linededup.count_lines(docs).cache()
    filters = linededup.build_filters(held, 3).cache()
    for r in linededup.drop_common_lines(docs, held, filters, 3).collect():
        lines = (texts[r.doc_id] or "").split("\n")
        kept = [line for line in lines if not key(line) or counts[key(line)] < 3]
        assert (r.text, r.n_lines, r.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    part = docs.where("doc_id % 3 = 0")
    fewer = linededup.change_counts(held, removed=part).cache()
    again = linededup.change_counts(fewer, added=part).cache()
    assert again.exceptAll(held).count() == 0 and held.exceptAll(again).count() == 0
    back = linededup.change_filters(linededup.change_filters(filters, held, fewer, 3), fewer, again, 3)
    want = linededup.drop_common_lines(docs, held, filters, 3)
    assert linededup.drop_common_lines(docs, again, back, 3).exceptAll(want).count() == 0
    none = linededup.count_lines(empty)
    assert linededup.drop_common_lines(empty, none, linededup.build_filters(none)).count() == 0


def test_huffman_round_trip():
    rng = np.random.default_rng(3)
    for n in (1, 2, 700):
        counts = rng.integers(1, 10**6, n)
        ids = rng.choice(50_000, n, replace=False)
        book = Codebook(ids, code_lengths(counts))
        sizes = np.array([1, 64, 65, 300])
        tokens = rng.choice(ids, sizes.sum()).astype(np.uint32)
        bodies, spans = pack(tokens, np.concatenate([[0], np.cumsum(sizes)]), book.encoder())
        back = unpack(b"".join(bodies), np.array([len(b) for b in bodies]), b"".join(spans), sizes, book.decoder())
        assert (back == tokens).all()


def test_token_files_hold_the_tokenizer_s_ids(spark, docs, empty, tokenizers_dir, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    odd = ["a.'s <|endoftext|>x, don't", "J̌ café x\ty  Z!!,", "1,2.5 ab.cd"]
    more = docs.select("doc_id", "text").union(spark.createDataFrame([(1000 + i, t) for i, t in enumerate(odd)], "doc_id bigint, text string"))
    tokenfiles.write_token_files(more, str(tmp_path / "t"), path)
    tokenizer, start = Tokenizer.from_file(path), 0
    texts = dict(more.collect())
    for r in tokenfiles.read_token_files(spark, str(tmp_path / "t")).orderBy("start").collect():
        want = tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [2]
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (start, want)
        start += len(want)
    assert tokenfiles.token_file_digests(empty, path).count() == 0


def test_token_files_keep_the_order_of_a_stored_mix(spark, tokenizers_dir, tmp_path):
    ids = [7, 3, 9, 3, 1, 12, 5]
    mix = spark.createDataFrame([(i, f"text number {i}") for i in ids], "doc_id bigint, text string").coalesce(1)
    mix.write.parquet(str(tmp_path / "mix"))
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    placed = tokenfiles.token_file_digests(spark.read.parquet(str(tmp_path / "mix")), path, tokenfiles.stored_order())
    assert [r.doc_id for r in placed.orderBy("start").collect()] == ids


def test_token_counts_follow_edits(docs, empty, tokenizers_dir):
    ranks = os.path.join(tokenizers_dir, "byte_bpe_50k.tiktoken")
    count = lambda t: len(tokencounts._encoding(ranks).encode_ordinary(t or ""))
    edits = F.expr("array(struct(5 as start, 9 as end, ' Zoë  ' as new), struct(0 as start, 99999 as end, repeat('ab cd ', 900) as new), struct(1000 as start, 2001 as end, ' ' as new))")
    counted = tokencounts.count_tokens(docs, ranks)
    assert all(r.n_tokens == count(r.text) for r in counted.collect())
    assert all(r.n_tokens == count(r.text) for r in tokencounts.apply_edits(counted.withColumn("edits", edits), ranks).collect())
    assert tokencounts.count_tokens(empty, ranks).count() == 0


def test_mix_meets_its_targets(docs, empty):
    draws, sources = mixing.draw_mix(docs)
    rows, by_source = draws.collect(), {s.source_no: s for s in sources.collect()}
    taken = Counter()
    for r in rows:
        words = sum(p.end_word - p.first_word for p in r.pieces)
        assert words <= 3 * r.size and r.size == len(re.findall(mixing.WORD, made_up_texts()[r.doc_id] or ""))
        taken[r.source_no] += words
    assert all(abs(taken[k] - s.target) <= 1 for k, s in by_source.items()) and by_source[max(by_source)].source is None
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(re.findall(mixing.WORD, r.text)) for r in mixed.collect()) == sum(taken.values())
    assert mixing.draw_mix(empty)[0].count() == 0
    assert mixing.targets([10, 0, 1000]) == [30.0, 0.0, 980.0]


def test_mix_keeps_documents_whole(spark):
    sizes = {i: 30_000 if i % 10 == 0 else 50 + 37 * i for i in range(60)}
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(n)), "en", f"s{i % 3}", 0) for i, n in sizes.items()]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    texts, cut = {r[0]: r[1] for r in rows}, Counter()
    mixed = mixing.mix_documents(docs).collect()
    for r in mixed:
        assert texts[r.doc_id].startswith(r.text.strip()) and r.n_chars == len(r.text)
        cut[r.source] += r.text != texts[r.doc_id]
    assert len(mixed) > 30 and max(cut.values()) <= 1
    taken = Counter()
    for r in mixed:
        taken[r.source] += len(r.text.split())
    assert all(abs(taken[s.source] - s.target) <= 1 for s in mixing.draw_mix(docs)[1].collect())


def test_similar_documents_match_brute_force(docs, empty):
    sets, parent = {}, {}
    for i, text in enumerate(made_up_texts()):
        w = re.findall(mixing.WORD, low(text))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
        parent[i] = i

    def top(i):
        return i if parent[i] == i else top(parent[i])

    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = top(a), top(b)
                parent[max(x, y)] = min(x, y)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_documents(docs).collect()}
    assert got == {i: (len(s), top(i)) for i, s in sets.items()} and len({top(i) for i in sets}) < len(sets) - 40
    assert jaccard.similar_documents(empty).count() == 0


def test_one_row_stays_of_a_repeated_id(spark):
    rows = [(1, "some plain words here"), (1, "some plain words here"), (2, "quite another text"), (2, "and a third one"), (3, "Some plain WORDS here"), (4, None)]
    kept = jaccard.keep_one_of_each(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted(kept.collect(), key=lambda r: r.doc_id) == [(1, rows[0][1]), (2, "and a third one"), (4, None)]


def test_similar_sets_share_a_signature_that_neither_can_spare():
    draw = np.random.default_rng(5)
    for size in [*range(4, 40), 63, 64, 65, 127, 129, 146, 255, 256, 257, 500, 1024, 1025, 3000]:
        for _ in range(10):
            pool = draw.integers(0, 1 << 64, 2 * size, dtype=np.uint64, endpoint=False)
            gone = int(draw.integers(0, size // 5 + 1))
            # At most a fifth of the union is in one set only.
            added = int(draw.integers(0, max((size - 5 * gone) // 4, 0) + 1))
            sets = np.sort(pool[:size]), np.sort(pool[gone : size + added])
            bounds = np.cumsum([0, *map(len, sets)])
            spare = jaccard.spare_signatures(np.concatenate(sets), bounds)
            found, owner = jaccard.signatures(np.concatenate(sets), bounds)
            common = set(found[owner == 0].tolist()) & set(found[owner == 1].tolist())
            # The shared signatures are the most frequent ones, which is the worst case.
            assert len(common) > spare.max(), (size, gone, added)


def test_short_sets_with_one_more_element_share_a_signature():
    draw = np.random.default_rng(7)
    for size in (4, 5, 6, 7, 8):
        pool = draw.integers(0, 1 << 64, (200_000, size + 1), dtype=np.uint64, endpoint=False)
        keys = []
        for sets in (np.sort(pool[:, :size]), np.sort(pool)):
            found, owner = jaccard.signatures(sets.ravel(), np.arange(len(sets) + 1) * sets.shape[1])
            keys.append((found ^ jaccard.at.mix(owner.astype(np.uint64)), owner))
        shared = np.isin(keys[0][0], keys[1][0])
        assert len(np.unique(keys[0][1][shared])) == len(pool), size


def test_fingerprints_tell_where_texts_differ(spark):
    rows = spark.createDataFrame([("One.\n\nTwo. Three.", "One.\n\nTwo. Four."), (None, ""), ("a\n\n\nb", "a\n\nb")], "a string, b string")
    a, b = merkle.sections(F.col("a")), merkle.sections(F.col("b"))
    near = merkle.likeness(merkle.leaves(F.col("a")), merkle.leaves(F.col("b")))
    got = rows.select((merkle.root(a) == merkle.root(b)).alias("same"), merkle.changed_sections(a, b).alias("at"), near.alias("near")).collect()
    assert [(r.same, r["at"]) for r in got] == [(False, [1]), (True, []), (False, [1])] and 0 < got[0].near < 1 == got[1].near


def test_surrogates_are_consistent_and_distinct(spark, empty):
    # Invented addresses and numbers.
    texts = [f"Write to user{i}@mail.example.com or +1 (555) 010-{1000 + i}, from 10.0.{i}.7." for i in range(60)]
    texts += ["WRITE TO USER1@MAIL.EXAMPLE.COM", "Ask Ms Petra or Mr Hugo", None, "", "a@b.example.com c@b.example.com"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r for r in surrogates.replace_personal_data(rows, "k").collect()}
    mail = [re.search(r"\S+@\S+", got[i].text)[0] for i in range(60)]
    assert len(set(mail)) == 60 and not any(m in texts[i] for i, m in enumerate(mail))
    assert got[60].text.split()[-1] == mail[1].upper() and got[62].text is None and got[63].n_replaced == 0
    assert "Petra" not in got[61].text and "Hugo" not in got[61].text and got[61].n_replaced == 2
    assert surrogates.replace_personal_data(empty, "k").count() == 0


def test_surrogates_of_a_full_format_are_exchanged(spark, monkeypatch):
    monkeypatch.setattr(surrogates, "MOST_TURNS", 2)
    # Invented version numbers: nearly all that have four digits from 1 to 9, more than can find an unused one.
    values = [f"{a}.{b}.{c}.{d}" for a in range(1, 10) for b in range(1, 10) for c in range(1, 10) for d in range(1, 9)]
    rows = spark.createDataFrame([("ip", v) for v in [*values, "10.20.30.40"]], "kind string, value string")
    got = {r["value"]: r.surrogate for r in surrogates.assign_surrogates(rows, "k").collect()}
    assert len(got) == len(values) + 1 == len(set(got.values())) and all(v != s for v, s in got.items())
    assert got["10.20.30.40"] not in got


def test_surrogates_of_names_keep_title_and_gender(spark):
    # Invented people.
    texts = ["Ms Ingrid met Mr Andrea.", "Mr John Smith's car", "Mr. McDonald, Mrs O'Brien-Lee and Frau J. von Berg came", "Then Mr Smith left.", "госпожа Анна Петрова", "Madame d'Arc sah Herrn Meyer den Brief lesen"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r for r in surrogates.replace_personal_data(rows, "k").collect()}

    def gender(name):
        return {g for (g, _), names in surrogates.NAMES.items() if any(name.startswith(n) for n in names)}

    first = re.fullmatch(r"Ms (\w+) met Mr (\w+)\.", got[0].text)
    assert gender(first[1]) == {"woman"} and gender(first[2]) == {"man"} and got[0].n_replaced == 2
    full = re.fullmatch(r"Mr (\w+) (\w+)'s car", got[1].text)
    assert gender(full[1]) == gender(full[2]) == {"man"} and got[1].n_replaced == 1
    assert got[3].text == f"Then Mr {full[2]} left."
    three = re.fullmatch(r"Mr\. (\w+), Mrs (\w+) and Frau (\w+) von (\w+) came", got[2].text)
    assert [gender(n) for n in three.groups()] == [{"man"}, {"woman"}, {"woman"}, {"woman"}]
    assert re.fullmatch(r"госпожа \w+ \w+", got[4].text) and not re.search("Анна|Петрова", got[4].text)
    assert re.fullmatch(r"Madame d'(?!Arc)\w+ sah Herrn (?!Meyer)\w+ den Brief lesen", got[5].text)


def test_surrogates_cover_many_formats(spark):
    # Invented numbers and keys.
    found = ["(555) 010-1234", "+33 1 23 45 67 89", "555-010-1234", "01 23 45 67 89", "030 1234567", "020 7946 0958", "+49 (0)30 123456", "+1 (555) 010-1234"]
    found += ["2001:db8::8a2e:370:7334", "2001:0db8:0000:0000:0000:8a2e:0370:7334", "GB82 WEST 1234 5698 7654 32", "DE89370400440532013000"]
    found += ["192.0.2.44", "078-05-1120", "4111 1111 1111 1111", "0123456789abcdef0123456789abcdef"]
    texts = [f"See {x}, then go." for x in found]
    keys = ['api_key = "Zx9kQw7LmN2pRt5vYb8c"', "token: hJ4-kLmz_Qw8rTyUiOp3", "Phone: 612 345 678"]
    plain = ["At 12:30:45 on 2024-01-02 we had 1 234 567 words, std::vector and 3.14159.", "The key internationalization is long.", "COPY OF AB12 THIS TEXT"]
    rows = spark.createDataFrame(list(enumerate(texts + keys + plain)), "doc_id bigint, text string")
    got = {r.doc_id: r for r in surrogates.replace_personal_data(rows, "k").collect()}
    shape = lambda t: re.sub("[A-Z]", "A", re.sub("[0-9a-z]", "0", t))
    for i, text in enumerate(texts + keys):
        assert got[i].n_replaced == 1 and got[i].text != text and shape(got[i].text) == shape(text), (text, got[i].text)
        if i < len(found):
            assert re.fullmatch(r"See .*, then go\.", got[i].text) and sum(a != b for a, b in zip(text, got[i].text)) > 3, (text, got[i].text)
    assert [got[len(texts + keys) + i].text for i in range(len(plain))] == plain


BSD_OPENING = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"


def test_licenses(spark, empty):
    cases = {
        "Some words. Released under the MIT License.": ["MIT"],
        "THIS WORK IS LICENSED UNDER THE GNU GENERAL PUBLIC LICENSE, VERSION 3.": ["GPL-3.0"],
        "x\nLicensed under CC BY-NC 4.0.\nAll rights reserved.": ["CC-BY-NC-4.0", "proprietary"],
        "This is licensed under the MIT License": ["MIT"],
        "Licensed under the Apache License 2.0": ["Apache-2.0"],
        "under the terms of the GNU General Public License as published by the\n# Free Software Foundation; either version 2 of the License, or (at your option) any later version.": ["GPL-2.0"],
        "released under GPLv3": ["GPL-3.0"],
        "GNU AFFERO GENERAL PUBLIC LICENSE\n  Version 3, 19 November 2007": ["AGPL-3.0"],
        "Distributed under the BSD-2-Clause license.": ["BSD-2-Clause"],
        f"{BSD_OPENING}: 1. Keep the notice. 2. Reproduce it.": ["BSD-2-Clause"],
        f"{BSD_OPENING}: 1. Keep the notice. 2. Reproduce it. 3. Neither the name of the copyright holder may be used.": ["BSD-3-Clause"],
        "ISC License": ["ISC"],
        "The MIT professor lost a driving license.": [],
        "The driving license office is closed.": [],
        "": [],
        None: [],
    }
    rows = spark.createDataFrame(list(enumerate(cases)), "doc_id bigint, text string")
    for r in licenses.find_licenses(rows).collect():
        assert [n.license for n in r.notices] == list(cases.values())[r.doc_id]
    assert licenses.find_licenses(empty).count() == 0


def test_line_field_learns_and_scores_odd_texts(spark, docs, empty):
    good = [(i, f"The plain text number {i} has words.\nAnd a second line, too.") for i in range(60)]
    bad = [(100 + i, f"BUY!!! ### {i} $$$\n*** WIN !!! ***") for i in range(60)]
    rows = spark.createDataFrame(good + bad, "doc_id bigint, text string")
    labels = rows.where("doc_id % 2 = 0").select("doc_id", (F.col("doc_id") < 100).cast("int").alias("quality"))
    field = linecrf.fit_on_sample(rows, labels)
    assert all((r.score >= 0.5) == (r.doc_id < 100) for r in linecrf.score_documents(rows, field).collect())
    assert all(0 <= r.score <= 1 for r in linecrf.score_documents(docs, field).collect())
    assert linecrf.keep_good(docs, field).columns == docs.columns and linecrf.keep_good(empty, field).count() == 0
    blank = linecrf.fit_on_sample(rows, labels.limit(0))
    assert {r.score for r in linecrf.score_documents(rows, blank).collect()} == {0.5}
