"""The corpus operators against plain Python on small rows, odd ones included."""

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from chainmart.llm import (components, language, licenses, line_dedup, mixing, packing, quality_rules, simhash, spotsigs,
                           text as text_columns)
from pyspark.sql import functions as F

#: The columns of documents, and some whose names the operators use themselves.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, size long, rank long, row string, "
          "_stats string, component long, line string, weight double, dropped string")
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omikron pi rho sigma tau upsilon".split()


def prose(seed, n):
    draw = np.random.default_rng(seed)
    return " ".join("".join(draw.choice(list("abcdefghijklmnop"), 6)) if k % 3 else WORDS[draw.integers(20)] for k in range(n))


def sample_texts():
    """Invented texts: copies, near copies, blanks, nulls, odd characters and one very long line."""
    long_text = prose(1, 60)
    near = long_text.split()
    near[30] = "changed"
    return [long_text, long_text, " ".join(near), long_text.upper(), None, "", " \n\t", "one", "one", "a\x0bb\x0cc\r\nd",
            prose(2, 40) + "\n" + prose(3, 30), prose(3, 30) + "\n" + prose(2, 40), "ÄÖ ñandú\u00a0x\u2003y", prose(4, 9) + "\n\n" + prose(4, 9),
            (prose(5, 8) + " ") * 5, prose(6, 30_000), "<|endoftext|> ends 'tis 12"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ("en", "de", None)[i % 3], ("b", "a", None)[i % 3], len(t or ""), 1, 2, "x", "y", 3, "z", 0.5, "d")
            for i, t in enumerate(sample_texts())]
    rows.append(rows[3])  # a repeated row
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_components_match_search(spark):
    draw = np.random.default_rng(3)
    pairs = [(int(a), int(b)) for a, b in draw.integers(0, 300, (200, 2))] + [(1000, k) for k in range(1001, 1100)] + [(5, 5), (None, 3)]
    best = {n: n for p in pairs if None not in p for n in p}
    for _ in best:
        for a, b in pairs:
            if a is not None:
                best[a] = best[b] = min(best[a], best[b])
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {n: c for n, c in best.items() if n in got}
    assert set(best) - set(got) <= {c for n, c in best.items() if n == c}


def test_simhash_components(spark, docs):
    def expected(text):
        words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        if not words:
            return 0
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    marks = {i: expected(t) for i, t in enumerate(sample_texts())}
    group = {i: i for i in marks}
    for _ in group:
        for i in marks:
            for j in marks:
                if bin(marks[i] ^ marks[j]).count("1") <= 4:
                    group[i] = group[j] = min(group[i], group[j])
    got = simhash.near_duplicate_components(docs).collect()
    assert len(got) == len(marks) + 1
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in got} == {i: (marks[i], group[i]) for i in marks}


def test_crowded_variants_are_compared_in_blocks(spark):
    draw = np.random.default_rng(9)
    near = {int(sum(1 << int(b) for b in draw.choice(60, 2, replace=False))) for _ in range(300)}
    far = {int(x) for x in draw.integers(1 << 40, 1 << 62, 100)}
    rows = spark.createDataFrame(list(enumerate(sorted(near | far))), "node long, fingerprint long")
    groups = components.connected_components(simhash.link_fingerprints(rows, 4, block_rows=40)).collect()
    assert len(groups) == len(near) - 1 and len({r.component for r in groups}) == 1


def test_one_document_of_each_group_stays(docs, nothing):
    kept = simhash.keep_one_per_component(docs)
    assert kept.columns == docs.columns
    ids = sorted(r.doc_id for r in kept.select("doc_id").collect())
    groups = {r.component_id for r in simhash.near_duplicate_components(docs).collect()}
    assert ids == sorted(groups)
    assert simhash.near_duplicate_components(nothing).count() == 0


def test_quality_statistics(docs):
    def expected(text):
        text, words = text or "", words_of(text)
        places = defaultdict(list)
        for k in range(len(words) - 7):
            places[tuple(words[k:k + 8])].append(k)
        repeated = {k + j for found in places.values() if len(found) > 1 for k in found for j in range(8)}
        lines = [x for x in text.split("\n") if words_of(x)]
        return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)

    rows = quality_rules.judge_quality(docs.select("doc_id", "text"), []).select("doc_id", "_stats", "_base_failed", "_kept").collect()
    for r in rows:
        s, want = r._stats, expected(sample_texts()[r.doc_id])
        assert (s.words.n_words, s.word_chars, s.n_symbols, s.n_dup_lines, s.words.n_repeat_words) == want
        assert r._base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0]) and r._kept == (not r._base_failed)


def test_rules_find_a_planted_conjunction():
    draw = np.random.default_rng(1)
    rows = {"a": draw.random(3000), "b": draw.random(3000), "c": draw.random(3000)}
    bad = (rows["a"] > 0.7) & (rows["b"] <= 0.4) | (rows["c"] > 0.95)
    rules = quality_rules.learn_rules(rows, bad)
    found = np.logical_or.reduce([quality_rules._covers(r, rows, 3000) for r in rules])
    assert (found == bad).mean() > 0.98


def test_quality_rules_on_labels(spark, docs, nothing):
    # Invented documents: shouting ones are labelled bad.
    texts = [(prose(k, 30).upper() if k % 4 == 0 else prose(k, 30)) for k in range(120)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 != 0)) for k in range(60)] + [(None, 1), (3, None)], "doc_id long, quality int")
    rules = quality_rules.fit_quality_rules(table, labels)
    kept = {r.doc_id for r in quality_rules.judge_quality(table, rules).where("_kept").collect()}
    assert kept == {k for k in range(120) if k % 4}
    assert quality_rules.fit_quality_rules(nothing, labels) == []


def test_repeated_lines(docs, nothing):
    texts = sample_texts()
    first, best = {}, {}
    for i, t in enumerate(texts):
        for k, line in enumerate((t or "").split("\n")):
            if words_of(line):
                first.setdefault(line, (i, k))
    sets = {x: {x[i:i + 8] for i in range(max(1, len(x) - 7))} for x in first}
    group = {x: x for x in first}
    for _ in range(5):
        for a in first:
            for b in first:
                if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b], key=first.get)
    for x in first:
        best[group[x]] = min(best.get(group[x], (99, 0)), first[x])
    want = {i: t if t is None else "\n".join(x for k, x in enumerate(t.split("\n")) if not words_of(x) or best[group[x]] == (i, k))
            for i, t in enumerate(texts)}
    got = line_dedup.deduplicate_lines(docs)
    assert got.columns == docs.columns
    assert {r.doc_id: r.text for r in got.collect()} == want
    assert line_dedup.deduplicate_lines(nothing).count() == 0


def test_lines_that_meet_often_are_compared_once(spark):
    line = prose(7, 60)
    lines = spark.createDataFrame([(1, line), (2, line + "."), (3, prose(8, 60))], "line_id long, line string")
    bands = line_dedup.candidate_bands(lines)
    assert bands.where("line_id = 1").count() > 1
    merged = line_dedup._merge_equal_bands(bands).collect()
    assert sorted(r.line_id for r in merged) == [1, 2] and len({r.band for r in merged}) == 1


def test_mix_reaches_targets(spark, nothing):
    draw = np.random.default_rng(2)
    sizes = [(k, " ".join(["w"] * int(n)), ("b", "a", "c", None)[min(3, int(draw.integers(0, 6)))])
             for k, n in enumerate(draw.integers(0, 80, 900))] + [(None, "w w", "a"), (5000, None, "b"), (5001, "w", "tiny")]
    docs = spark.createDataFrame(sizes, "doc_id long, text string, source string")
    plan = {r.source: r for r in mixing.plan_mix(docs).collect()}
    total = Counter()
    for _, text, source in sizes:
        total[source] += len((text or "").split())
    order = sorted((s for s in total if s is not None)) + [None]
    weights = dict(zip(order, (3, 1, 2, 3, 1)))
    low, high = 0.0, 1e9
    for _ in range(200):  # the level at which the capped shares add up
        level = (low + high) / 2
        reached = sum(min(2 * total[s], level * weights[s]) for s in order)
        low, high = (level, high) if reached < 1.5 * sum(total.values()) else (low, level)
    for s in order:
        assert plan[s].target == pytest.approx(min(2 * total[s], low * weights[s]), rel=1e-6)
    counted = mixing.count_copies(docs.withColumn("size", text_columns.count_words(F.col("text"))), mixing.plan_mix(docs)).collect()
    taken = Counter()
    for r in counted:
        assert 0 <= r.copies <= 2
        taken[r.source] += r.copies * r["size"]
    assert len(counted) == len(sizes)
    for s in order:
        assert abs(taken[s] - plan[s].target) <= 2 + 0.002 * plan[s].target
    assert mixing.mix_documents(nothing).count() == 0


def test_mix_fills_the_gap_behind_a_very_long_document(spark):
    sizes = [(k, 500, "a") for k in range(500)] + [(500, 60_000, "a"), (501, 0, "a"), (7, 500, "a")] + [(k, 100, "b") for k in range(600, 3600)]
    docs = spark.createDataFrame([(k, "w " * n, source) for k, n, source in sizes], "doc_id long, text string, source string").cache()
    drawn = set()
    for seed in range(8):
        plan = mixing.plan_mix(docs, weights=(1, 9), share=0.5, seed=seed)
        rows = mixing.count_copies(docs.withColumn("size", text_columns.count_words(F.col("text"))), plan, seed).collect()
        target = {r.source: r.target for r in rows}
        for source in target:
            assert sum(r.copies * r["size"] for r in rows if r.source == source) == pytest.approx(target[source], rel=0.01)
        drawn.add(tuple(r.doc_id for r in rows if r.copies))
    assert len(drawn) == 8


def test_packing_round_trip(docs, nothing):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = packing.pack_documents(docs, capacity=256).collect()
    pieces = defaultdict(list)
    for r in got:
        pieces[r.doc_id].append(r)
    for i, text in enumerate(sample_texts()):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        own = sorted({r.piece: r for r in pieces[i]}.values(), key=lambda r: r.piece)
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
        assert sum(r.length for r in own) == len(ids) and all(r.length == 256 for r in own[1:]) and own[0].length <= 256
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in own)
    places = defaultdict(list)
    for r in got:
        places[r.sequence_id].append((r.offset, r.length))
    for used in places.values():
        ends = np.cumsum([0, *(n for _, n in sorted(used))])
        assert [o for o, _ in sorted(used)] == ends[:-1].tolist() and ends[-1] <= 256
    assert packing.pack_documents(nothing).count() == 0


def test_packing_plan_is_tight():
    draw = np.random.default_rng(4)
    counts = np.bincount(np.minimum(draw.lognormal(4, 1, 20_000).astype(int) + 1, 512), minlength=513)
    plan = packing.plan_sequences(counts)
    used = Counter()
    for filling, times in plan:
        assert sum(s * n for s, n in filling) <= 512
        for s, n in filling:
            used[s] += n * times
    assert used == Counter({s: int(n) for s, n in enumerate(counts) if n})
    assert sum(t for _, t in plan) <= 1.002 * (np.arange(513) @ counts) / 512 + 1


def test_fingerprints(spark, docs, nothing):
    texts = sample_texts()
    got = {r.doc_id: set(r.marks) for r in docs.select("doc_id", spotsigs.fingerprint(F.col("text")).alias("marks")).collect()}
    assert got[0] == got[1] and got[4] == got[5] == got[6] == set()
    pairs = spark.createDataFrame([([1, 2, 3], [2, 3, 4]), ([], []), ([1], list(range(30)))], "a array<long>, b array<long>")
    assert [r[0] for r in pairs.select(spotsigs.likeness(F.col("a"), F.col("b"))).collect()] == [0.5, 1.0, 1 / 30]
    unique = docs.dropDuplicates(["doc_id"])
    following = spotsigs.with_next_document(unique, {"text": F.col("text")}, 4).collect()
    assert {r.doc_id: r.next.text for r in following} == {i: texts[(i + 1) % len(texts)] for i in range(len(texts))}
    assert spotsigs.with_next_document(nothing, {"text": F.col("text")}, 4).count() == 0


def test_similar_documents_match_brute_force(spark):
    draw = np.random.default_rng(12)
    original = draw.choice(5000, 40, replace=False)
    sets = [{int(x) for x in draw.choice(original, 40 - int(n), replace=False)} for n in draw.integers(0, 9, 60)]  # near copies
    sets += [{int(x) for x in draw.choice(12, n, replace=False)} for n in draw.integers(1, 10, 120)]  # small sets of common chains
    sets += [{int(x) for x in draw.choice(10**6, 30)} | {1, 2, 3} for _ in range(40)] + [set(), set(), set(range(4)), set(range(5))]
    sets += sets[50:70]
    for threshold in (0.8, 0.5):
        best = list(range(len(sets)))
        pairs = [(i, j) for i in best for j in range(i) if len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j])]
        changed = True
        while changed:
            changed = False
            for i, j in pairs:
                if best[i] != best[j]:
                    best[i] = best[j] = min(best[i], best[j])
                    changed = True
        rows = spark.createDataFrame([(i, sorted(s)) for i, s in enumerate(sets)] + [(None, [4, 7_000_000]), (None, sorted(sets[0]))],
                                     "doc_id long, marks array<long>")
        got = [(r.doc_id, r.class_id) for r in spotsigs.similar_documents(rows, threshold).collect()]
        assert sorted((i, c) for i, c in got if i is not None) == list(enumerate(best))
        assert sorted((c for i, c in got if i is None), key=str) == [best[0], None]
    assert spotsigs.similar_documents(rows.limit(0)).count() == 0


def test_forward_sums_all_segmentations():
    pieces = {p: i for i, p in enumerate(["▁", "▁a", "a", "b", "ab", "▁ab"], 2)}
    chances = np.array([[0, 1e-8, .3, .1, .2, .15, .05, .2]]).T
    want = .2 + .3 * .05 + .3 * .2 * .15 + .1 * .15
    assert language.score_words(["ab"], pieces, chances)[0, 0] == pytest.approx(np.log(want))
    counts = language.expected_pieces(["ab"], np.array([[10.0]]), pieces, chances)
    assert counts[pieces["▁ab"], 0] == pytest.approx(10 * .2 / want)


def test_languages_held_out(spark, docs, nothing):
    # Invented words of two made-up languages.
    draw = np.random.default_rng(8)
    sound = {"xa": ["ka", "ro", "ti", "mu"], "yo": ["she", "ing", "th", "ou"]}
    rows = [(k, " ".join("".join(draw.choice(sound[s], 3)) for _ in range(12)), s) for k in range(80) for s in [("xa", "yo")[k % 2]]]
    table, pieces = spark.createDataFrame(rows, "doc_id long, text string, lang string"), language.load_pieces()
    names, chances = language.learn_languages(table, F.col("doc_id") < 40, pieces)
    found = {r.doc_id: r.lang_pred for r in language.identify_languages(table, names, chances, pieces).collect()}
    assert names == ["xa", "yo"] and all(found[k] == s for k, _, s in rows)
    odd = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_languages(docs, names, chances, pieces).collect()}
    assert odd[4] == odd[5] == odd[6] == ("und", 0.0) and all(0 <= s <= 1 for _, s in odd.values())
    assert language.learn_languages(nothing, F.lit(True), pieces)[0] == []


def test_number_signs_are_no_letters(spark):
    pieces = language.load_pieces()
    docs = spark.createDataFrame([(0, "the house", "en"), (1, "das Haus", "de"), (2, "½ ② 12²", None), (3, "the½house", None)],
                                 "doc_id long, text string, lang string")
    found = language.identify_languages(docs, *language.learn_languages(docs, F.col("doc_id") < 2, pieces), pieces).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {0: "en", 1: "de", 2: "und", 3: "en"}


def test_licenses(spark, docs, nothing):
    model = licenses.train_license_model([prose(k, 20) for k in range(200)] + ["the work of the author is free to all readers"] * 9)
    for family, notices in licenses.TEMPLATES.items():
        for notice in notices:
            assert licenses.find_license(f"{prose(1, 5)} {notice} {prose(2, 5)}", model)[0] == family
    assert licenses.find_license("This library is open to the public on Monday", model) is None
    other = licenses.find_license("Licensed under the Foo Bar License, version 9", model)
    assert other is None or other[0] == licenses.UNKNOWN
    assert all(r.notices == [] for r in licenses.scan_licenses(docs, model).collect())
    assert licenses.scan_licenses(nothing, licenses.fit_on_documents(nothing)).count() == 0


def test_similar_licenses_are_told_apart():
    model = licenses.train_license_model([prose(k, 20) for k in range(200)])
    notices = {
        "Licensed under CC BY-ND 4.0.": "cc-by-nd",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.": "cc-by-nd",
        "Licensed under CC BY-NC-ND 4.0.": "cc-by-nc-nd",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.": "cc-by-nc-sa",
        "it under the terms of the GNU Affero General Public License as published by the Free Software Foundation": "agpl",
        "are made available under the terms of the Eclipse Public License 2.0 which is available at": "epl-2.0",
        "SPDX-License-Identifier: MIT": "mit",
        "// SPDX-License-Identifier: Apache-2.0": "apache-2.0",
        "SPDX-License-Identifier: WTFPL": licenses.UNKNOWN,
        "This work is licensed under a Creative Commons Attribution-NoDerivs 3.0 Unported License.": licenses.UNKNOWN,
    }
    for notice, family in notices.items():
        found = licenses.find_license(notice, model)
        assert found is None and family == licenses.UNKNOWN or found[0] in (family, licenses.UNKNOWN), (notice, found)
    sure = [licenses.find_license(n, model)[0] == f for n, f in notices.items() if f != licenses.UNKNOWN]
    assert sum(sure) >= 6


def test_wrapped_licenses():
    model = licenses.train_license_model([prose(k, 20) for k in range(200)])
    headers = {
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy\n"
               "of this software and associated documentation files (the \"Software\"), to deal\n"
               "in the Software without restriction, including without limitation the rights",
        "gpl": "# This program is free software: you can redistribute it and/or modify\n"
               "# it under the terms of the GNU General Public License as published by\n"
               "# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.",
        "lgpl": " * This library is free software; you can redistribute it and/or\n"
                " * modify it under the terms of the GNU Lesser General Public\n"
                " * License as published by the Free Software Foundation; either\n"
                " * version 2.1 of the License, or (at your option) any later version.",
        "bsd": "Redistribution and use in source and binary forms, with or without\n"
               "modification, are permitted provided that the following conditions are met:"}
    for family, header in headers.items():
        found = licenses.find_notices(f"{prose(1, 9)}\n\n{header}\n\n{prose(2, 9)}\nReleased under the MIT License.", model)
        assert [(n[0], n[1]) for n in found] == [(2, family), (5 + header.count("\n"), "mit")]


def test_pipeline_stages(spark, docs, nothing, tmp_path):
    spark.createDataFrame([(0, 1), (7, 0)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    for rows in (docs, nothing):
        kept = rows
        for name, stage in corpus_pipeline.STAGES[:-1]:
            kept = text_columns.materialize(stage(spark, kept, str(tmp_path)))
            assert kept.columns == docs.columns, name
        packed = corpus_pipeline.STAGES[-1][1](spark, kept, str(tmp_path))
        assert packed.where("piece = 0").count() == kept.count()
