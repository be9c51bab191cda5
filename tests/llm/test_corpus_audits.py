"""The audits of sources, filters and addresses, against plain Python over small and odd rows."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from pyspark.sql import functions as F

from strata.llm import divergence, filter_audit, language, repeats, url_filters

DOCS = "doc_id long, text string, lang string, source string, rank int, p long"


def plain_divergence(docs, min_docs=3, top=200):
    """The same report term by term; ``docs`` holds (lang, source, text)."""
    counts, seen = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text or "")
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in terms]
        counts[lang or "", source or ""].update(terms)
        seen[lang or ""].update(set(terms))
    out = set()
    for lang in seen:
        kept = [t for t, n in seen[lang].items() if n >= min_docs]
        own = {s: c for (of, s), c in counts.items() if of == lang}

        def shares(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        p, q = {s: shares(c) for s, c in own.items()}, shares(sum(own.values(), Counter()))
        for s in own:
            pairs = [(o, sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept)) for o in own if o != s]
            terms = [(t, (p[s][t] - q[t]) ** 2 // q[t]) for t in kept if own[s][t] and p[s][t] > q[t]]
            for part, rows, most in (("pair", pairs, None), ("term", terms, top)):
                ordered = sorted(rows, key=lambda r: (-r[1], r[0].encode()))[:most]
                out |= {(lang, s, part, item, value, i) for i, (item, value) in enumerate(ordered, 1)}
    return out


ODD_TEXTS = [
    ("en", "a", "The cat, the DOG; naïve\u00a0word x1y"), ("en", "b", "the cat cat cat dog"), ("en", "c", "the dog y x"),
    ("en", "a", "dog x y"), ("en", None, None), ("en", "", "the " * 3000), ("de", "a", "1 2 3"), (None, "b", "É é É"),
    (None, "b", "É"), (None, "c", "É Z"), ("en", "d", ""), ("en", "a", "the cat"), ("en", "a", "the cat"),
]


def test_divergence_equals_pricing_every_term(spark):
    rows = [(i, text, lang, source, 1, 2) for i, (lang, source, text) in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame(rows, DOCS)
    got = [tuple(r) for r in divergence.source_divergence(docs, top=2).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain_divergence(ODD_TEXTS, top=2)
    assert divergence.source_divergence(docs.where("false")).collect() == []


def test_divergence_of_all_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("lang", "source", "text").collect()
    got = divergence.audit_document_sources(spark, sf001).collect()
    assert {tuple(r) for r in got} == plain_divergence([tuple(r) for r in docs])


def test_rows_that_share_an_id_keep_their_own_text(spark):
    repeated, own = " ".join(f"w{i}" for i in range(30)), " ".join(f"own{i}" for i in range(30))
    rows = [(1, repeated), (2, repeated), (3, repeated), (3, own), (None, repeated), (None, own)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = repeats.without_passages(docs, repeats.repeated_passages(docs)).collect()
    assert sorted((r.text for r in got if r.doc_id == 3)) == sorted([repeated, own])
    assert sorted((r.text for r in got if r.doc_id is None)) == sorted([repeated, own])
    assert [r.text for r in got if r.doc_id == 2] == [""]


def test_languages_are_those_that_rows_declare(spark):
    # made-up languages with words of their own
    words = {"xx": "baka lomi tuna rive sola", "yy": "qurz wexq zzaw prrk xuqq"}
    rows = [(i, f"{words[lang]} {words[lang]}", lang) for i, lang in enumerate(["xx", "yy"] * 30)]
    rows += [(100, words["xx"], None), (101, words["yy"], None), (102, None, "xx")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    nothing = F.lit(None).cast("string")
    args = [F.col("doc_id"), F.col("text"), F.col("lang"), nothing, nothing]
    got = {r.key: r.language for r in language.identify_languages(docs, *args).collect()}
    assert (got[0], got[1], got[100], got[101], got[102]) == ("xx", "yy", "xx", "yy", "und")
    undeclared = docs.withColumn("lang", nothing)
    assert {r.language for r in language.identify_languages(undeclared, *args).collect()} == {"und"}


def plain_audit(docs, flags):
    """Each order applied step by step; ``docs`` holds (doc_id, source, text), ``flags`` doc_id: (good, toxic)."""
    least = {}
    for doc_id, _, text in docs:
        if doc_id is not None:
            least[text or ""] = min(doc_id, least.get(text or "", doc_id))
    parts = defaultdict(list)
    for doc_id, source, text in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)),
            "E": doc_id is not None and doc_id > least[text],
        }
        parts[source or ""].append((fails, *flags.get(doc_id, (False, False))))
    out = set()
    for part, rows in parts.items():
        steps, shapley = [], Counter()
        for order in permutations("ABCDE"):
            left = rows
            for step, f in enumerate(order, 1):
                gone = [r for r in left if r[0][f]]
                left = [r for r in left if not r[0][f]]
                failing = sum(r[0][f] for r in rows)
                only = sum(r[0][f] and sum(r[0].values()) == 1 for r in rows)
                shapley[f] += len(gone)
                steps.append((f, ("".join(order), step, len(left), len(gone), failing - len(gone), only,
                                  sum(r[1] for r in gone), sum(r[2] for r in gone))))
        out |= {(part, *row, shapley[f]) for f, row in steps}
    return out


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_filter_audit_equals_applying_every_order(spark, request, scale):
    data_dir = request.getfixturevalue(scale)
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "source", "text").collect()
    labels = spark.read.parquet(os.path.join(data_dir, "labels.parquet")).where("doc_id IS NOT NULL").collect()
    flags = defaultdict(lambda: (False, False))
    for r in labels:
        good, toxic = flags[r.doc_id]
        flags[r.doc_id] = (good or r.quality == 1, toxic or r.toxic == 1)
    got = [tuple(r) for r in filter_audit.audit_document_filters(spark, data_dir).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain_audit([tuple(r) for r in docs], flags)


def test_filter_audit_of_copies_without_ids_and_of_nothing(spark):
    rows = [(None, "a", "x"), (None, "a", "x"), (4, "a", "x"), (4, "b", "x"), (7, "b", "x"), (2, "c", None), (3, "c", "")]
    docs = spark.createDataFrame(rows, "doc_id long, part string, text string").selectExpr(
        "doc_id", "part", "coalesce(text, '') AS text"
    )
    flags = spark.createDataFrame([(4, True, False), (7, True, False)], "doc_id long, good boolean, toxic boolean")
    cells = filter_audit.failure_cells(docs, flags, filter_audit.text_failures(F.col("text")), "E")
    got = {tuple(r) for r in filter_audit.audit_filters(cells, "ABCDE").collect()}
    assert got == plain_audit(rows, {4: (True, False), 7: (True, False)})
    assert filter_audit.audit_filters(
        filter_audit.failure_cells(docs.where("false"), flags, {"A": F.lit(True)}, "E"), "AE").collect() == []


def plain_rule(url):
    """(host, path, rule, verdict) of the fixed rules alone."""
    found = re.match(r"(?s)(?:.*?)://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fits = [r for r in url_filters.RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


def test_rules_decide_first_and_templates_the_rest(spark):
    # made-up addresses: one host whose /ads/ pages are blocked by a rule on its old paths
    rules = [url_filters.Rule("block", "shop.test", "/ads/old"), url_filters.Rule("allow", "shop.test", "/news/old")]
    urls = [f"http://shop.test/{kind}/{age}{i}" for kind in ("ads", "news") for age in ("old", "new") for i in range(40)]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in url_filters.judge_urls(rows, rules).collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        assert got[i].verdict == ("block" if "/ads/" in url else "allow"), url
        assert list(got[i].template) == [url.split("/")[3], "*"]


def test_every_address_is_judged(spark, sf001):
    odd = [None, "", "nothing", "http://", "HTTP://A.Example.ORG/es/1?x#y", "x://org", "x://org/", "x://notorg/", "a://b://c/d",
           "http://example.org/en/1", "http://example.org/en/1", "https://x.com/fr/\n1", "//com/de/", "http://É.com/de/É#",
           "http://h.net" + "/a" * 3000]
    given = [r.url for r in spark.read.parquet(os.path.join(sf001, "pages.parquet")).collect()]
    urls = odd + given
    rows = spark.createDataFrame([(i, u, "x", 1) for i, u in enumerate(urls)], "page_id long, url string, host string, pages int")
    got = {r.page_id: r for r in url_filters.judge_urls(rows).collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        host, path, rule, verdict = plain_rule(url)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule), url
        assert got[i].verdict == verdict or (verdict is None and got[i].verdict in ("allow", "block"))
    assert url_filters.judge_urls(rows.where("false")).collect() == []


def test_similar_branches_share_their_evidence(spark):
    rows = [("h", 0, b, n, k) for b, n, k in [(1, 100, 50), (2, 100, 52), (3, 100, 99), (4, 0, 0)]]
    branches = spark.createDataFrame(rows, "host string, parent long, branch long, labelled long, blocked long")
    got = {r.branch: (r.blocked, r.labelled) for r in url_filters.merged_branches(branches).collect()}
    assert got == {1: (102, 200), 2: (102, 200), 3: (99, 100)}
