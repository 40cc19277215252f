"""The corpus operators on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa
from pyspark.sql import functions as F

from loadwright.io import fresh_dir
from loadwright.llm import chat_format, decontamination, licenses, mixing, near_duplicates, quality_rules, queries, toxicity, warc

DOCS = "doc_id long, text string, source string, m string"


def words(rng, n):
    return [f"w{rng.randint(0, 5000)}" for _ in range(n)]


def test_near_duplicates_match_all_pairs(spark):
    rng, rows = random.Random(3), []
    for _ in range(12):
        base = words(rng, 120)
        for copy in range(rng.randint(1, 7)):
            text = list(base)
            for _ in range(copy * 2):
                text[rng.randrange(len(text))] = "changed"
            rows.append((len(rows), " ".join(text).upper() if copy == 1 else " ".join(text)))
    rows += [(900, None), (901, ""), (902, "one two"), (903, "One TWO"), (904, "one"), rows[0]]
    sets = {i: near_sets(t) for i, t in rows}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    docs = spark.createDataFrame([(i, t, "s", "m") for i, t in rows], DOCS)
    got = near_duplicates.near_duplicate_groups(docs).collect()
    assert len(got) == len(rows)
    assert {tuple(r) for r in got} == {(i, len(s), root[i]) for i, s in sets.items()}
    kept = near_duplicates.one_of_each(docs)
    assert kept.columns == docs.columns and {r[0] for r in kept.collect()} == set(root.values())


def near_sets(text, k=5):
    w = (text or "").lower().split()
    return {tuple(w[i : i + k]) for i in range(len(w) - k + 1)} if len(w) >= k else ({tuple(w)} if w else set())


def test_rules_learn_a_threshold_and_keep_rows(spark):
    rng = random.Random(1)
    text = lambda bad: " ".join(w + ("##" if bad else "") for w in words(rng, 80))
    rows = [(i, text(i % 4 == 0), "s", "m") for i in range(160)] + [(900, None, None, None), (901, "", "s", "m"), (902, "a b c " * 40, "s", "m")]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(160)], "doc_id long, quality int")
    rules = quality_rules.fitted(docs, labels)
    out = quality_rules.judged(docs, rules)
    assert out.columns == [*docs.columns, "quality_check"]
    kept = {r[0] for r in out.where("quality_check.kept").collect()}
    assert kept == {i for i in range(160) if i % 4}
    check = {r["doc_id"]: r["quality_check"] for r in out.collect()}
    assert tuple(check[902])[:5] == (120, 120, 0, 0, 120) and check[900]["n_words"] == 0
    assert quality_rules.fitted(docs, labels.limit(0)) == []


def test_benchmark_windows(spark, monkeypatch):
    item = "Alpha beta, gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron"
    bench = spark.createDataFrame([(1, item), (2, "short item"), (3, None), (4, "")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "see: " + item.upper() + " end", "s", "m"), (2, "a SHORT-item here", "s", "m"), (3, "clean text", "s", "m"), (4, None, "s", "m"), (3, "clean text", "s", "m")], DOCS)
    for size in (decontamination.SET_BYTES, 40):  # the small one needs several sets
        monkeypatch.setattr(decontamination, "SET_BYTES", size)
        got = sorted((r["id"], r["n_words"], r["n_hit"], r["items"], r["contaminated"]) for r in decontamination.benchmark_hits(docs, bench).collect())
        assert got == [(1, 17, 15, ["1"], True), (2, 4, 2, ["2"], True), (3, 2, 0, [], False), (3, 2, 0, [], False), (4, 0, 0, [], False)]
    assert sorted(r[0] for r in decontamination.decontaminated(docs, bench).collect()) == [3, 3, 4]
    texts = {r["doc_id"]: r["text"] for r in decontamination.decontaminated(docs, bench, spans=True).collect()}
    assert texts == {1: "see: end", 2: "a here", 3: "clean text", 4: None}


def test_benchmark_windows_across_pieces(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "PIECE", 4)
    rng = random.Random(5)
    text = words(rng, 60)
    bench = spark.createDataFrame([(i, " ".join(text[i : i + n])) for i, n in ((0, 14), (20, 3), (30, 13), (45, 15))], "item_id long, text string")
    docs = spark.createDataFrame([(1, " ".join(text), "s", "m"), (2, " ".join(text[:33]), "s", "m")], DOCS)
    got = {r["id"]: (r["n_words"], r["n_hit"], r["items"]) for r in decontamination.benchmark_hits(docs, bench).collect()}
    assert got == {1: (60, 45, ["0", "20", "30", "45"]), 2: (33, 17, ["0", "20"])}


def test_only_hits_are_shuffled(spark, capsys):
    bench = spark.range(3000).selectExpr("id as item_id", "array_join(transform(sequence(0, 40), i -> concat('w', id * 41 + i)), ' ') as text")
    docs = spark.createDataFrame([(1, "w1 w2", "s", "m")], DOCS)
    decontamination.found_windows(docs.selectExpr("doc_id as id", "text", "1L as text_code"), decontamination.item_windows(bench)).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_benchmark_items_without_an_id_count(spark):
    bench = spark.createDataFrame([(None, "secret question"), (None, "shared words"), (7, "shared words")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "a secret question", "s", "m"), (2, "shared words", "s", "m"), (3, "clean", "s", "m")], DOCS)
    got = sorted((r["id"], r["n_hit"], r["items"], r["contaminated"]) for r in decontamination.benchmark_hits(docs, bench).collect())
    assert got == [(1, 2, [], True), (2, 2, ["7"], True), (3, 0, [], False)]


def test_mix_meets_targets_and_reruns_agree(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(words(rng, rng.randint(1, 60))), ["a", "b", "c", None][min(3, i % 7)], "m") for i in range(700)] + [(900, None, "a", "m")]
    docs = spark.createDataFrame(rows, DOCS)
    out = mixing.mixed(docs)
    per = out.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("size")).collect()
    assert all(abs(r["taken"] - r["target"]) < 60 and r["target"] <= 3 * r["size"] for r in per)
    assert out.where("taken > 3 * size").count() == 0
    assert sorted(out.select("id", "taken").collect()) == sorted(mixing.mixed(docs.repartition(5)).select("id", "taken").collect())
    copies = mixing.shuffled_copies(docs)
    assert copies.count() == out.agg(F.sum(F.size("shards"))).first()[0]
    assert mixing.mixed(docs.limit(0)).count() == 0


def test_mix_passes_over_documents_that_do_not_fit(spark):
    rows = [(i, "w " * 100, "a", "m") for i in range(300)] + [(900, "w " * 30_000, "a", "m"), (901, "w " * 15_000, "b", "m"), (902, "w " * 15_000, "b", "m"), (902, "w", "b", "m")]
    docs = spark.createDataFrame(rows, DOCS)
    for seed in range(3):
        out = mixing.mixed(docs, weights=(1, 2), seed=seed).collect()
        for source in "ab":
            own = [r for r in out if r["source"] == source]
            left = own[0]["target"] - sum(r["taken"] for r in own)
            copies = own[0]["target"] // own[0]["source_size"]
            assert 0 <= left and all(r["size"] > left for r in own if r["taken"] == copies * r["size"] and r["id"] != 902)
        assert len({len(r["shards"]) for r in out if r["id"] == 902}) == 1


def test_mix_of_very_many_sources(spark, monkeypatch):
    rng = random.Random(8)
    docs = spark.createDataFrame([(i, "w " * rng.randint(1, 60), ["a", "b", "c", "d", None][min(4, i % 9)], "m") for i in range(300)], DOCS)
    few = {r["id"]: (r["target"], r["taken"]) for r in mixing.mixed(docs).collect()}
    monkeypatch.setattr(mixing, "MOST_SOURCES", 3)
    monkeypatch.setattr(mixing, "SHARD_WORDS", 2000)
    many = mixing.mixed(docs).collect()
    assert {r["id"]: (r["target"], r["taken"]) for r in many} == few
    assert all(len(r["shards"]) * r["size"] == r["taken"] and None not in r["shards"] for r in many)
    assert len({s for r in many for s in r["shards"]}) > 1


def test_hypergeometric_split_is_exact():
    import numpy as np

    quotas = np.array([1024, 7, 0, 300])
    split = mixing.split_quotas(quotas, 6, np.random.default_rng(0))
    assert split.shape == (6, 4) and (split.sum(axis=0) == quotas).all() and (split >= 0).all()


def test_archives_round_trip(spark):
    body = "<p>" + "é\r\n\r\nWARC/1.0\r\n" * 20  # made up to look like record boundaries
    rows = [(3, "http://b.example/x", body), (1, "http://a.example/", body), (2, None, None), (4, "http://a.example/", "small"), (5, "http://a.example/", "small")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    path = fresh_dir(spark, "test_warc")
    warc.write_archives(pages, path)
    history = warc.merged_history(warc.capture_index(spark, path))
    got = [(r["url_key"], r["page_id"]) for r in history.collect()]
    assert got == sorted(got) and len(got) == 5
    kinds = {r["page_id"]: (r["payload_bytes"], r["record_type"], r["refers_to"]) for r in history.collect()}
    size = len(body.encode())
    written = {h["WARC-Record-ID"]: (h["WARC-Type"], h.get("WARC-Refers-To"), body in bytes(block).decode()) for f in spark.read.format("binaryFile").load(path).collect() for h, block, *_ in warc.parsed(f["content"])}
    assert written["<urn:page:1>"] == ("response", None, True) and written["<urn:page:3>"] == ("revisit", "<urn:page:1>", False)
    assert {r["payload_digest"] for r in history.where("page_id in (1, 3)").collect()} == {hashlib.sha256(body.encode()).hexdigest()}
    assert kinds == {1: (size, "response", None), 3: (size, "revisit", 1), 2: (0, "response", None), 4: (5, "response", None), 5: (5, "response", None)}


def test_one_record_is_read_by_its_place(spark):
    pages = spark.createDataFrame([(i, f"http://h{i}.example/", f"<p>é {i}</p>" * i) for i in range(30)], "page_id long, url string, html string")
    path = fresh_dir(spark, "test_warc_places")
    warc.write_archives(pages.repartition(3), path)
    for r in warc.merged_history(warc.capture_index(spark, path)).collect():
        with open(r["archive"].removeprefix("file:"), "rb") as archive:
            archive.seek(r["record_offset"])
            record = archive.read(r["record_length"])
        assert record.startswith(b"WARC/1.0\r\n") and f"<urn:page:{r['page_id']}>".encode() in record
        assert record.split(b"\r\n\r\n", 2)[2].decode() == f"<p>é {r['page_id']}</p>" * r["page_id"]


def test_archived_pages_keep_their_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "CAPTURES_A_PART", 10)
    pages = spark.createDataFrame([(i, f"http://h{i * 7 % 40}.example/", "<p>" + "x" * 200 * (i % 3)) for i in range(60)], "page_id long, url string, html string")
    pages.repartition(4).write.parquet(str(tmp_path / "pages.parquet"))
    got = queries.archived_pages(spark, str(tmp_path)).repartition(5).collect()
    placed = sorted(got, key=lambda r: (r["part"], r["position"]))
    assert len({r["part"] for r in got}) > 1 and len({(r["part"], r["position"]) for r in got}) == 60
    assert placed == sorted(got, key=lambda r: (r["url_key"], r["captured"], r["page_id"]))


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(4)
    for n in range(9):
        runs = [sorted(rng.randint(0, 50) for _ in range(rng.randint(0, 12))) for _ in range(n)]
        assert list(warc.LoserTree([iter(r) for r in runs], lambda x: x)) == sorted(x for r in runs for x in r)


def test_chat_text_reads_back():
    # Made-up turns that look like the template.
    texts = ["", "plain", "### User: </turn>\n", r"\### Assistant: </turn> ok", " </turn>", "#### ", "\\\\", "a\n### b: c </turn>\n", "é###"]
    turns = [(role, t) for t in texts for role in ("user", "assistant", "odd: role\n")]
    text, mask = chat_format.formatted(turns)
    assert chat_format.parsed(text) == turns and len(mask) == len(texts)


def test_chat_segments_join_up(spark):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"t{i} </turn>") for i in range(9)] + [(2, 0, None, None), (None, 0, "user", "x"), (1, 0, "user", "t0 </turn>")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    whole, cut = (sorted(map(tuple, chat_format.digests(chat_format.formatted_conversations(df, n)).drop("formatted_chars").collect()), key=str) for n in (1000, 2))
    assert whole == cut and {(r[0], r[1]) for r in whole} == {(1, 10), (2, 1), (None, 1)}


def test_license_labels(spark):
    rows = [(1, "Licensed under the Apache License, Version 2.0. MIT-License", "s", "m"), (2, "SPDX-License-Identifier: GPL-3.0-or-later", "s", "m"), (3, "limit licenses", "s", "m"), (4, None, "s", "m"), (5, "GNU Lesser General Public License", "s", "m")]
    got = {r["id"]: r for r in licenses.license_findings(spark.createDataFrame(rows, DOCS)).collect()}
    assert (got[1]["labels"], got[1]["n_base"], got[1]["first_word"], got[1]["last_word"]) == ("apache,mit", 2, 3, 8)
    assert (got[2]["labels"], got[2]["score"]) == ("gpl", 1.0)
    assert (got[3]["labels"], got[3]["n_base"], got[4]["n_words"], got[4]["score"]) == ("", 0, 0, 0.0)
    assert got[5]["labels"] == "gpl,lgpl" and got[5]["base_labels"] == "gpl"


def test_wrapped_license_statements(spark):
    bsd = ["Redistribution and use in source and binary forms, with or without", "modification, are permitted provided that"]
    isc = ["Permission to use, copy, modify, and/or distribute this software for any", "purpose with or without fee"]
    public = ["This is released into the public", "domain."]
    forms = ["{}\n{}", "{}\r\n{}", "# {}\n# {}", "/*\n * {}\n * {}\n */", "// {}\n//   {}", "/* {} */\n/* {} */", "** {}  **\n** {} **", "-- {}\n-- {}", "dnl {}\ndnl {}"]
    cases = [(label, form.format(*lines)) for label, lines in (("bsd", bsd), ("isc", isc), ("public-domain", public)) for form in forms]
    docs = spark.createDataFrame([(i, text, "s", "m") for i, (_, text) in enumerate(cases)], DOCS)
    got = {r["id"]: r["labels"] for r in licenses.license_findings(docs).collect()}
    assert got == {i: label for i, (label, _) in enumerate(cases)}


def test_every_license_is_found_by_tag_and_name():
    tags = """0BSD AFL-3.0 AGPL-3.0-only Apache-2.0 APSL-2.0 Artistic-2.0 BSD-3-Clause BSL-1.0 BUSL-1.1 CC-BY-4.0 CC-BY-NC-4.0 CC-BY-NC-ND-4.0
        CC-BY-NC-SA-4.0 CC-BY-ND-4.0 CC-BY-SA-4.0 CC0-1.0 CDDL-1.0 CECILL-2.1 CPL-1.0 ECL-2.0 EPL-2.0 EUPL-1.2 GFDL-1.3-only GPL-2.0+ ISC LGPL-2.1-or-later
        Llama3.1 LPPL-1.3c MIT MPL-2.0 MS-PL MS-RL MulanPSL-2.0 NCSA ODbL-1.0 ODC-By-1.0 OFL-1.1 OpenSSL OSL-3.0 PHP-3.01 PostgreSQL Python-2.0 QPL-1.0
        SSPL-1.0 Unlicense W3C WTFPL Zlib ZPL-2.1""".lower().split()
    rules = licenses.all_rules()
    found = lambda text: {d[0] for d in licenses.detections(text, rules)}
    assert len(tags) == len(licenses.LICENSES)
    for (label, *_), tag in zip(licenses.LICENSES, tags):
        assert found(f"spdx-license-identifier: {tag}") == {label}
        assert label in found(f"license: {tag}")
    assert found("psf-2.0") == set() and found("spdx-license-identifier: psf-2.0") == {"python"}
    assert found("released under x11") == {"mit"} and found("the open database license") == {"odbl"}


def test_toxicity_on_held_out_rows_and_identity_terms(spark):
    rng, rows, labels = random.Random(6), [], []
    for i in range(600):
        toxic = i % 5 == 0
        # Made-up training bias: the group is named far more often in toxic texts.
        extra = (["vile", "rotten"] if toxic else []) + (["muslim"] if toxic and rng.random() < 0.6 or rng.random() < 0.05 else [])
        rows.append((i, " ".join(rng.sample(words(rng, 30) + extra, 30 + len(extra))), "s", "m"))
        labels.append((i, int(toxic)))
    docs, labels = spark.createDataFrame([*rows, (900, None, "s", "m"), (901, "a muslim man", "s", "m")], DOCS), spark.createDataFrame(labels, "doc_id long, toxic int")
    scores = {r["id"]: r["score"] for r in toxicity.scored(docs, toxicity.fitted(docs, labels)).collect()}
    held = [r[0] for r in docs.where(toxicity.held_out("doc_id")).collect() if r[0] < 600]
    assert held and all((scores[i] >= 0.5) == (i % 5 == 0) for i in held)
    assert scores[901] < 0.5 and 0 <= scores[900] < 0.5


def test_swapping_groups_hardly_changes_a_neutral_sentence(spark):
    rng, rows, labels = random.Random(7), [], []
    for i in range(900):
        toxic = i % 5 == 0
        # Made-up training bias: groups are named mostly in toxic texts, in the singular or the plural.
        named = [rng.choice(["muslims", "women", "muslim", "gay"])] if rng.random() < (0.7 if toxic else 0.05) else []
        rows.append((i, " ".join(words(rng, 30) + ["vile"] * toxic + named), "s", "m"))
        labels.append((i, int(toxic)))
    model = toxicity.fitted(spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, "doc_id long, toxic int"))
    terms = [toxicity.NEUTRAL, *toxicity.IDENTITY_TERMS]
    scores = model.scores(*toxicity.word_sets(pa.array([f"the {term} went home" for term in terms])))
    assert {"women", "muslims"} <= set(terms) and max(scores) - min(scores) < 0.05 and max(scores) < 0.5
    assert model.scores(*toxicity.word_sets(pa.array(["the vile one went home"])))[0] > 0.5


def test_rules_lie_between_the_classes(spark):
    rng = random.Random(9)
    rows = [(i, " ".join(w + "##" * (i % 4 == 0) for w in words(rng, 80)), "s", "m") for i in range(160)]
    rules = quality_rules.fitted(spark.createDataFrame(rows, DOCS), spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(160)], "doc_id long, quality int"))
    clean = spark.createDataFrame([(1, " ".join(["#", *words(rng, 500)]), "s", "m")], DOCS)
    assert quality_rules.judged(clean, rules).first()["quality_check"]["kept"]
