"""Results for whole tables against plain Python versions, on tables with odd rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import pytest

from loadwright.io import read_table
from loadwright.llm import chat_format, queries

SPACED = re.compile("[^\x20\x09-\x0d]+")
PLAIN = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
ASCII_LOWER = {upper: upper + 32 for upper in range(65, 91)}


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def lower(text: str | None) -> str:
    return (text or "").translate(ASCII_LOWER)


@pytest.fixture(scope="module")
def texts(spark, odd_dir):
    return dict(read_table(spark, odd_dir, "documents").select("doc_id", "text").collect())


def result(df, *columns):
    """Rows of a result by id, in the given columns."""
    rows = df.select(*columns).collect()
    found = {r[0]: tuple(r)[1:] for r in rows}
    assert len(found) == len(rows)
    return found


def without_repeats(units: dict, size: int) -> dict:
    """For each id, which units stand in a window that also starts in a document with a smaller id."""
    first, removed = {}, {}
    for i in sorted(units):
        for at in range(len(units[i]) - size + 1):
            first.setdefault(units[i][at : at + size], i)
    for i, u in units.items():
        gone = bytearray(len(u))
        for at in range(len(u) - size + 1):
            if first[u[at : at + size]] < i:
                gone[at : at + size] = b"\1" * size
        removed[i] = gone
    return removed


def test_repeated_words(spark, odd_dir, texts):
    units = {i: tuple(SPACED.findall(t or "")) for i, t in texts.items()}
    gone = without_repeats(units, 50)
    expected = {i: (len(u), sum(gone[i]), sha(" ".join(w for w, g in zip(u, gone[i]) if not g))) for i, u in units.items()}
    assert any(e[1] for e in expected.values())
    assert result(queries.repeated_words_removed(spark, odd_dir), "doc_id", "n_words", "n_removed", "kept_sha256") == expected


def test_repeated_bytes(spark, odd_dir, texts):
    units = {i: (t or "").encode() for i, t in texts.items()}
    gone = without_repeats(units, 50)
    expected = {i: (len(u), sum(gone[i]), len(re.findall(b"\1+", gone[i])), sha(bytes(b for b, g in zip(u, gone[i]) if not g))) for i, u in units.items()}
    assert any(e[1] for e in expected.values())
    assert result(queries.repeated_bytes_removed(spark, odd_dir), "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == expected


def test_quality_counts(spark, odd_dir, texts):
    expected = {}
    for i, text in texts.items():
        words = SPACED.findall(text or "")
        windows = [tuple(words[at : at + 3]) for at in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {at + k for at, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if SPACED.search(line)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        expected[i] = (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed)
    got = queries.quality_verdicts(spark, odd_dir).cache()
    assert result(got, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == expected
    assert got.where("base_failed and kept").isEmpty() and not got.where("kept").isEmpty()


def test_benchmark_overlap(spark, odd_dir, texts):
    holders = defaultdict(set)
    for item, text in read_table(spark, odd_dir, "benchmark").select("item_id", "text").collect():
        words = PLAIN.findall(lower(text))
        for at in range(max(len(words) - 12, min(len(words), 1))):
            holders[tuple(words[at : at + 13])].add(str(item))
    expected = {}
    for i, text in texts.items():
        words, hit, items = PLAIN.findall(lower(text)), set(), set()
        for size in {len(w) for w in holders}:
            for at in range(len(words) - size + 1):
                if found := holders.get(tuple(words[at : at + size])):
                    hit.update(range(at, at + size))
                    items |= found
        expected[i] = (len(words), len(hit), len(items), sha(",".join(sorted(items))), bool(hit) and 20 * len(hit) >= len(words))
    assert any(e[1] for e in expected.values())
    assert result(queries.benchmark_overlap(spark, odd_dir), "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == expected


def test_near_duplicate_documents(spark, odd_dir, texts):
    sets, having = {}, defaultdict(list)
    for i, text in texts.items():
        words = SPACED.findall(lower(text))
        sets[i] = {tuple(words[at : at + 3]) for at in range(max(len(words) - 2, min(len(words), 1)))}
        for shingle in sets[i]:
            having[shingle].append(i)
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, own in sets.items():
        for j, both in Counter(j for shingle in own for j in having[shingle] if j < i).items():
            if 100 * both >= 85 * (len(own) + len(sets[j]) - both):
                a, b = sorted((top(i), top(j)))
                root[b] = a
    expected = {i: (len(s), top(i), top(i) == i) for i, s in sets.items()}
    assert not all(e[2] for e in expected.values())
    assert result(queries.near_duplicate_documents(spark, odd_dir), "doc_id", "n_shingles", "component_id", "kept") == expected


def test_archived_pages(spark, odd_dir):
    payloads = {i: (html or "").encode() for i, html in read_table(spark, odd_dir, "pages").select("page_id", "html").collect()}
    first = {}
    for i in sorted(payloads):
        first.setdefault(payloads[i], i)
    again = {i for i, p in payloads.items() if len(p) >= 100 and first[p] != i}
    expected = {i: (len(p), sha(p), "revisit" if i in again else "response", first[p] if i in again else None) for i, p in payloads.items()}
    assert result(queries.archived_pages(spark, odd_dir), "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to") == expected


def test_formatted_conversations(spark, sf0001):
    turns = defaultdict(list)
    table = read_table(spark, sf0001, "conversations")
    for i, _, role, text in sorted(table.select("conv_id", "turn", "role", "text").distinct().collect(), key=lambda r: r[:2]):
        turns[i].append((role, text or ""))
    own = {i: "".join(text for role, text in t if role == "assistant") for i, t in turns.items()}
    expected = {i: (len(t), sha("".join(f"{role}\n{text}\n" for role, text in t)), len(own[i]), sha(own[i])) for i, t in turns.items()}
    got = chat_format.digests(chat_format.formatted_conversations(table.distinct()))
    assert result(got, "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256") == expected


def test_source_mix(spark, odd_dir, texts):
    sources = dict(read_table(spark, odd_dir, "documents").select("doc_id", "source").collect())
    sizes = {i: len(SPACED.findall(t or "")) for i, t in texts.items()}
    total = Counter()
    for i, size in sizes.items():
        total[sources[i]] += size
    names = sorted(total, key=lambda s: (s is None, s or ""))
    weight = {s: 1 + k % 3 for k, s in enumerate(names)}
    target, left, free = {}, float(sum(sizes.values())), set(names)
    while free:
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = {s for s in free if share[s] > 3 * total[s]}
        target |= {s: 3.0 * total[s] for s in over} if over else share
        left -= sum(3 * total[s] for s in over)
        free = free - over if over else set()
    got = result(queries.source_mix(spark, odd_dir), "doc_id", "size", "source_size", "target", "taken")
    taken = Counter()
    for i, (size, source_size, wanted, took) in got.items():
        assert (size, source_size) == (sizes[i], total[sources[i]]) and wanted == pytest.approx(target[sources[i]])
        assert took <= 3 * size
        taken[sources[i]] += took
    assert got.keys() == sizes.keys()
    assert all(abs(taken[s] - target[s]) <= 0.05 * target[s] + 60 for s in names)


def test_license_places(spark, odd_dir, texts):
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    expected = {}
    for i, text in texts.items():
        words = PLAIN.findall(lower(text))
        places = [(at, label) for at in range(len(words)) for phrase, label in phrases.items() if tuple(words[at : at + len(phrase)]) == phrase]
        starts = [at for at, _ in places]
        expected[i] = (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places})))
    got = queries.license_labels(spark, odd_dir).cache()
    assert result(got, "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels") == expected
    assert all(set(filter(None, base.split(","))) <= set(labels.split(",")) and 0 <= score <= 1 for base, labels, score in result(got, "doc_id", "base_labels", "labels", "score").values())
