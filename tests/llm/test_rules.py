"""Rules, searches and the mix, each against a plain version on made-up rows."""

import random
import re
from collections import Counter

import pytest

from skyfence.llm.decontamination import benchmark_spans
from skyfence.llm.host_quality import host_verdicts, judge_documents
from skyfence.llm.license_scan import TEMPLATES, scan_licenses
from skyfence.llm.mixing import plan_mix, training_order
from skyfence.llm.personal_data import personal_spans, redact
from skyfence.llm.url_filter import judge_pages, page_links

from .corpus import documents, lower, texts, words


def test_benchmark_spans_match_plain_search(spark):
    rows = texts()
    items = [(1, " ".join(rows[0].split()[3:40])), (2, "one"), (3, None), (4, "!!"), (5, rows[4].upper()), (6, "a B")]
    found = {r.doc_id: r for r in benchmark_spans(documents(spark), spark.createDataFrame(items, "item_id long, text string")).collect()}
    word = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    windows: dict[tuple, set] = {}
    for item, text in items:
        own = word.findall(lower(text))
        for k in range(max(len(own) - 12, min(len(own), 1))):
            windows.setdefault(tuple(own[k : k + 13]), set()).add(item)
    for i, text in enumerate(rows):
        own, hit, seen = word.findall(lower(text)), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(own) - size + 1):
                if tuple(own[k : k + size]) in windows:
                    hit |= set(range(k, k + size))
                    seen |= windows[tuple(own[k : k + size])]
        row = found[i + 3]
        assert {k for s in row.spans for k in range(s.first_word, s.end_word)} == hit
        assert (row.n_words, row.item_ids) == (len(own), sorted(seen))


def test_measures_match_plain_counts(spark):
    found = {r.doc_id: r for r in judge_documents(documents(spark)).collect()}
    for i, text in enumerate(texts()):
        own, lines = words(text), [line for line in (text or "").split("\n") if words(line)]
        runs = Counter(tuple(own[k : k + 5]) for k in range(len(own) - 4))
        repeated = {p for k in range(len(own) - 4) if runs[tuple(own[k : k + 5])] > 1 for p in range(k, k + 5)}
        row = found[i + 3]
        assert (row.n_words, row.word_chars, row.n_dup_lines) == (len(own), sum(map(len, own)), len(lines) - len(set(lines)))
        assert row.n_repeat_words == len(repeated)
        assert row.base_failed == (len(own) < 10 or 100 * len(repeated) > 20 * len(own))


def test_small_hosts_are_judged_mildly(spark):
    rows = [("bad", True)] * 90 + [("bad", False)] * 10 + [("good", False)] * 100 + [("new", True)]
    found = {r.host: r for r in host_verdicts(spark.createDataFrame(rows, "host string, failed boolean")).collect()}
    assert not found["bad"].host_kept and found["good"].host_kept
    assert found["new"].host_failure_rate < 1


def test_mix_meets_targets_in_whole_documents(spark):
    # Sizes 100 and 10 with weights 5 and 2: the second source would get 31 but stops at 3 times its size.
    docs = spark.createDataFrame([(i, "w " * 10, "a") for i in range(10)] + [(i, "w", "b") for i in range(10, 20)] + [(20, None, "b")], "doc_id long, text string, source string")
    plan = plan_mix(docs).collect()
    assert {r.target for r in plan if r.doc_id < 10} == {80.0} and {r.target for r in plan if r.doc_id >= 10} == {30.0}
    taken = [sum(r.taken for r in plan if (r.doc_id < 10) == first) for first in (True, False)]
    assert taken == [80, 30] and sorted(map(tuple, plan)) == sorted(map(tuple, plan_mix(docs).collect()))
    order = training_order(docs).collect()
    assert len(order) == 8 + 30 and [r.position for r in order] == sorted(r.position for r in order)


def test_personal_data_places_and_masks(spark):
    # Addresses, numbers and the token are made up for the test.
    rows = ["é mail a.b@c.example.com_x@y.zz, host 10.0.0.256 or 10.0.0.25", "card 4111 1111 1111 1111, not 4111 1111 1111 1112", "call +1 (555) 010-9999!", None, "", "9" * 5000]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans if s.checked] for r in personal_spans(documents(spark, rows)).collect()}
    assert [[rows[i][s:e] for _, s, e in found[i + 3]] for i in (0, 1, 2)] == [
        ["a.b@c.example.com", "_x@y.zz", "10.0.0.25"],
        ["4111 1111 1111 1111"],
        ["+1 (555) 010-9999"],
    ]
    assert found[6] == found[7] == found[8] == []
    masked = {r.doc_id: r.text for r in redact(documents(spark, rows)).collect()}
    assert masked[5] == "call [phone]!" and masked[6] is None and masked[7] == ""


def test_licences_are_found_in_any_case(spark):
    notice = TEMPLATES["GPL-3.0 notice"]
    found = scan_licenses(documents(spark, [f"Some words first. {notice.upper()} More.", notice[:30], None, ""])).collect()
    assert [(r.doc_id, r.license, r.first_word) for r in found] == [(3, "GPL-3.0 notice", 3)]
    with pytest.raises(ValueError, match="under 5 words"):
        scan_licenses(documents(spark, []), {"short": "All rights reserved."})


def test_adjacent_licences_are_all_found(spark):
    orders = [("GPL-3.0 header", "MIT notice", "MIT permission"), ("MIT notice", "MIT permission"), ("BSD conditions", "Apache-2.0 notice", "GPL-3.0 notice")]
    rows = [" ".join(["word"] * shift + [TEMPLATES[name] for name in names]) for names in orders for shift in range(8)]
    found = {(r.doc_id, r.license) for r in scan_licenses(documents(spark, rows)).where("containment = 1").collect()}
    assert found == {(3 + 8 * i + shift, name) for i, names in enumerate(orders) for shift in range(8) for name in names}


def test_licences_match_a_count_of_all_shingles(spark):
    """Made-up texts that quote notices whole, in part, with changed words and next to each other."""
    rng = random.Random(3)
    rows = []
    for _ in range(150):
        parts = []
        for name in rng.sample(sorted(TEMPLATES), rng.randint(1, 3)):
            own = TEMPLATES[name].split()
            own = own[rng.choice([0, 0, 1, 3]) : len(own) - rng.choice([0, 0, 2])]
            parts += [w if rng.random() > 0.02 else "changed" for w in own] + ["word"] * rng.choice([0, 0, 2, 30])
        rows.append(" ".join(parts))

    def shingles(text):
        own = re.findall(r"[^\W_]+", text.lower())
        return [tuple(own[i : i + 5]) for i in range(len(own) - 4)]

    expected = {}
    for i, text in enumerate(rows):
        held = shingles(text)
        for name, template in TEMPLATES.items():
            wanted = set(shingles(template))
            if (share := len(wanted & set(held)) / len(wanted)) >= 0.8:
                expected[i + 3, name] = (round(share, 9), min(k for k, x in enumerate(held) if x in wanted))
    found = {(r.doc_id, r.license): (round(r.containment, 9), r.first_word) for r in scan_licenses(documents(spark, rows)).collect()}
    assert found == expected and 100 < len(found) and any(share < 1 for share, _ in found.values())


def test_blocks_reach_aliases_but_not_allowed_groups(spark):
    link = '<link rel="canonical" href="{}">'
    pages = [
        (1, "http://a.example.com/en/1", None),
        (2, "http://b.org/x", link.format("https://a.example.com/en/1/")),
        (3, "http://c.org/y", link.format("http://b.org/x#top")),
        (4, "HTTP://WWW.Example.com/en/2?a=//b", ""),
        (5, "http://d.org/z", '<meta http-equiv="refresh" content="0; url=http://www.example.com/en/2?a=//b">'),
        (6, None, None),
        (7, "no address", "<p>"),
        (8, "http://net", None),
        (9, "http://e.org/a/b/old.html?x=1", link.format("next.html")),
        (10, "http://e.org/a/b/next", link.format("../../c/./top?u=http://f.org/")),
        (11, "http://e.org/c/top?u=http://f.org/", link.format("http://a.example.com/en/1")),
        (12, "http://g.org/p", '<base href="http://e.org/a/">' + link.format("b/next.html")),
        (13, "http://g.org/q", link.format("mailto:a@e.org")),
    ]
    pages = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_pages(pages, page_links(pages)).collect()}
    assert found == {
        1: ("a.example.com", "/en/1", "example.com/en/", "block"),
        2: ("b.org", "/x", None, "block"),
        3: ("c.org", "/y", None, "block"),
        4: ("www.example.com", "/en/2", "www.example.com/en/", "allow"),
        5: ("d.org", "/z", None, "allow"),
        6: ("", "", None, "allow"),
        7: ("", "", None, "allow"),
        8: ("net", "", None, "allow"),
        9: ("e.org", "/a/b/old.html", None, "block"),
        10: ("e.org", "/a/b/next", None, "block"),
        11: ("e.org", "/c/top", None, "block"),
        12: ("g.org", "/p", None, "block"),
        13: ("g.org", "/q", None, "allow"),
    }


def test_empty_tables(spark):
    none = documents(spark, [])
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (judge_documents(none), plan_mix(none), personal_spans(none), scan_licenses(none), benchmark_spans(none, items)):
        assert result.count() == 0
    assert benchmark_spans(documents(spark), items).where("size(spans) > 0").count() == 0
