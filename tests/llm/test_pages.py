"""Operators on web pages; all pages and addresses are made up for the tests."""

import base64
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from qualimetry.llm import archives, bloom, page_text, url_rules


def page(i: int, body: str) -> str:
    return (
        f"<!DOCTYPE html><html><head><title>T{i}</title><style>p{{}}</style><script>var t='</p>';</script></head><body><nav><ul><li><a href=/x>Home</a></li></ul></nav>"
        f"<div class='cookie-notice'>We use cookies {i}</div>{body}<section id=comments><p>Nice {i}!</p></section><form><p>Mail</p></form><footer>&copy; site {i}</footer>"
    )


def test_main_text(spark):
    article = "<!-- ad --><article><header><h1>Fish &amp; chips</h1></header><p>One\n <b>bo</b>ld<br>line.<p>Two&nbsp;&#50;<aside>See also</aside><div class='share'>Share</div></article>"
    rows = [(1, "https://a.example/1", page(1, article)), (2, None, None), (3, "https://a.example/3", ""), (4, "https://a.example/4", "plain < text"), (5, "x", page(5, "<article></article>"))]
    # Without a marked article, texts that never change on a host are furniture.
    rows += [(10 + i, f"http://b.example/{i}", page(i, f"<div>All about fish</div><div><p>Story {i}</p><ul>{'<li>item</li>' * i}</ul></div><div>Fish since 1990</div>")) for i in range(4)]
    got = {r.page_id: r.main_text for r in page_text.extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got.pop(1) == "Fish & chips\n\nOne bold line.\n\nTwo 2"
    assert [got[i] for i in (2, 3, 4, 5)] == ["", "", "plain < text", ""]
    assert [got[10 + i] for i in range(4)] == ["\n\n".join([f"Story {i}", *["item"] * i]) for i in range(4)]


def test_copies_of_a_page_keep_their_text(spark):
    rows = [(i, "https://a.example/", "plain < text") for i in range(3)] + [(10 + i, None, f"<nav>Menu {i}</nav>{'<aside>Ad</aside>' * i}<h1>Fish</h1><p>Story</p>") for i in range(4)]
    got = {r.page_id: r.main_text for r in page_text.extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got == {**{i: "plain < text" for i in range(3)}, **{10 + i: "Fish\n\nStory" for i in range(4)}}


def test_wrapper_decides_on_marked_pages(spark):
    # The second article never changes, so it is an advert.
    html = "<div>The Fish Site</div><p>Posted by reader {0}</p><article><p>Story {0}</p><div>Written by fishermen</div></article><article>Buy fish</article>"
    rows = [(i, f"https://a.example/{i}", html.format(i)) for i in range(4)] + [(9, "https://b.example/", html.format(9))]
    got = {r.page_id: r.main_text for r in page_text.extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got == {**{i: f"Story {i}\n\nWritten by fishermen" for i in range(4)}, 9: "Story 9\n\nWritten by fishermen\n\nBuy fish"}


ARTICLES = {
    "shared headings": ("<div class=top>Soups</div><div><h1>Soup {0}</h1><h2>Ingredients</h2><ul><li>Fish {0}</ul><h2>Method</h2><p>Boil {0} hours.</div>", "Soup {0}|Ingredients|Fish {0}|Method|Boil {0} hours."),
    "layout named after its parts": ("<div class='site has-sidebar'><div id=nav-wrap><article class=post><p>Story {0}</article></div><div class=sidebar>More {0}</div></div>", "Story {0}"),
    "empty drawing": ("<article><svg/><p>Before {0}<svg class='a'/> and after</p></article>", "Before {0} and after"),
    "drawing never closed": ("<article><div>Kept<svg><path></div><p>Story {0}</article>", "Kept|Story {0}"),
    "small notices": ("<article><p class='advert'>Buy {0}</p><p>Story {0}<p class=cookie-notice>Cookies<p>End</article>", "Story {0}|End"),
    "comments": ("<main><article><h1>T {0}</h1><p>A long enough story {0}</article><div id=comments><article>Nice {0}</article></div></main>", "T {0}|A long enough story {0}"),
    "headline beside the article": ("<main><h1>T {0}</h1><article><p>A long enough story {0}</article></main>", "T {0}|A long enough story {0}"),
    "many parts": ("<article>{1}<p>Story {0}</article>", "{2}Story {0}"),
}


@pytest.mark.parametrize("pages", [1, 2, 5])
def test_article_is_whole_and_alone_on_any_number_of_pages(spark, pages):
    group = "".join(f"<{t}>Price {t}</{t}>" for t in "h2 h3 h4 h5 h6 p dt dd li td".split()) * 3
    texts = "".join(f"Price {t}|" for t in "h2 h3 h4 h5 h6 p dt dd li td".split()) * 3
    rows = [(f"{name} {i}", f"https://{n}.example/{i}", html.format(i, group)) for n, (name, (html, _)) in enumerate(ARTICLES.items()) for i in range(pages)]
    got = {r.page_id: r.main_text for r in page_text.extract_main_text(spark.createDataFrame(rows, "page_id string, url string, html string")).collect()}
    want = {f"{name} {i}": text.format(i, group, texts).replace("|", "\n\n") for name, (_, text) in ARTICLES.items() for i in range(pages)}
    if pages == 1:  # what is above the article on every page takes a second page to tell
        want["shared headings 0"] = "Soups\n\n" + want["shared headings 0"]
    assert got == want


def test_no_pages(spark):
    none = spark.createDataFrame([], "page_id bigint, url string, html string, host string, parts string")
    assert page_text.extract_main_text(none).collect() == []


def test_shapes_are_merged_a_few_at_a_time(spark, monkeypatch):
    assert [page_text.first_shares(n) for n in (0, 64**2, 64**2 + 1, 64**3 + 1)] == [64, 64, 64**2, 64**3]
    monkeypatch.setattr(page_text, "MERGED_AT_ONCE", 3)
    shape = lambda i: "".join(f"<{'h1' if i >> k & 1 else 'p'}>Text {i} {k}</p>" for k in range(5))
    rows = [(i, f"https://a.example/{i}", f"<div>The Fish Site</div><table></table>{shape(i)}") for i in range(32)]
    got = {r.page_id: r.main_text for r in page_text.extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got == {i: "\n\n".join(f"Text {i} {k}" for k in range(5)) for i in range(32)}


def test_squeezed_and_aligned():
    assert page_text.squeezed(list("abbbcdcde"))[0] == ["a", "b+", "c+", "d+", "e"]
    parts = lambda labels, low: [(x, False, [low], low, low) for x in labels]
    both = page_text.aligned(parts(["<a", "#x", "</a"], 1), parts(["<a", "#x+", "#y", "</a"], 2))
    assert [(p[0], p[1]) for p in both] == [("<a", False), ("#x+", False), ("#y", True), ("</a", False)]
    assert both[1][2:] == ([1, 2], 1, 2)


def test_url_rules(spark):
    rules = [("net/", "block", True), ("example.net/en/", "allow", True), ("example.net/en/private", "block", True), ("spam.example.org/", "block", False)]
    cases = {
        "https://www.EXAMPLE.net/en/1?x": ("www.example.net", "/en/1", "example.net/en/", "allow"), "http://example.net/en/private1": ("example.net", "/en/private1", "example.net/en/private", "block"),
        "http://a.net/": ("a.net", "/", "net/", "block"), "http://a.net": ("a.net", "", None, "allow"), "http://xnet/": ("xnet", "/", None, "allow"),
        "http://m.spam.example.org/a#b": ("m.spam.example.org", "/a", None, "block"), "no address": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "clash") for u in [*cases, "http://a.net/"]], "url string, rule string")
    got = url_rules.judge_urls(pages, spark.createDataFrame(rules, "entry string, verdict string, is_rule boolean")).collect()
    assert len(got) == len(cases) + 1
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in got} == cases


def test_longest_entry_equals_a_search_through_all_entries(spark):
    rng = random.Random(3)
    hosts = [".".join(rng.choice("ab") for _ in range(rng.randrange(1, 5))) for _ in range(40)]
    paths = ["/" + "/".join(rng.choice(["x", "y", "xx", ""]) for _ in range(rng.randrange(4))) for _ in range(40)]
    listed = {(rng.choice(hosts) + rng.choice(paths), rng.random() < 0.6) for _ in range(60)}
    # An entry has one verdict, whether it is a rule or not.
    entries = [(entry, "block" if len(entry) % 2 else "allow", is_rule) for entry, is_rule in sorted(listed)]
    urls = [f"http://{h}{p}" for h in hosts for p in paths]
    got = url_rules.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), spark.createDataFrame(entries, "entry string, verdict string, is_rule boolean")).collect()

    def fits(entry, host, path):
        site, slash, start = entry.partition("/")
        return (host == site or host.endswith("." + site)) and path.startswith(slash + start)

    for r in got:
        best = max(((is_rule, len(e), e, v) for e, v, is_rule in entries if fits(e, r.host, r.path)), default=None)
        assert (r.rule, r.verdict) == ((best[2] if best[0] else None, best[3]) if best else (None, "allow"))
    assert len(got) == len(urls) and len({(r.rule is None, r.verdict) for r in got}) == 4


def test_spam_sites_are_found_by_name(spark, tmp_path):
    spam = ["m.casino-win.example.com", "ADS-track.example.com", "spam-farm.example.com", "a.b.best-poker24.example", "xxx.example.com"]
    fine = ["adult-education.example.com", "free-farm.example.com", "anti-spam.example.com", "loads.example.com", "news.xxx", "example.com"]
    pages = spark.createDataFrame([(i, f"http://{host}{path}") for i, host in enumerate(spam + fine) for path in ("", "/en/1")], "page_id bigint, url string")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    got = url_rules.page_url_verdicts(spark, str(tmp_path)).collect()
    assert sorted((r.page_id, r.verdict) for r in got) == [(i, "block" if i < len(spam) else "allow") for i in range(len(spam + fine)) for _ in range(2)]
    entries = {r.entry for r in url_rules.spam_sites(pages).collect()}
    assert entries == {"casino-win.example.com", "ads-track.example.com", "spam-farm.example.com", "best-poker24.example", "xxx.example.com"}


def test_bloom_filter_misses_no_member(spark):
    members = spark.range(0, 3000, 3).select(F.concat(F.lit("m"), "id").alias("m"))
    rows = spark.range(30_000).select("id", F.concat(F.lit("m"), "id").alias("v"))
    passed = {r.id for r in bloom.possible_members(rows, "v", members, "m").select("id").collect()}
    assert set(range(0, 3000, 3)) <= passed and len(passed) < 1300


@pytest.mark.parametrize("gap", [0, 1 << 16])
def test_archive_round_trip(spark, tmp_path, monkeypatch, gap):
    monkeypatch.setattr(archives, "GAP_BYTES", gap)
    rows = [(1, "http://a.example/é x", "<p>ä</p>\r\n\r\n"), (2, "u", "<p>ä</p>\r\n\r\n"), (3, None, None), (4, "u", ""), (5, "u", "x" * 300_000), (None, "u", "y")]
    folder = f"{tmp_path}/warc"
    index = archives.write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string"), folder)
    digest = lambda t: base64.b32encode(hashlib.sha1((t or "").encode()).digest()).decode()
    refers = {1: 2, 3: 4}
    expected = {i: ("revisit" if i in refers else "response", len((t or "").encode()), digest(t), refers.get(i), None if i in refers else t or "") for i, _, t in rows}
    got = archives.read_records(index, folder).collect()
    assert {r.page_id: (r.record_type, r.payload_bytes, r.payload_digest, r.refers_to, r.html) for r in got} == expected
    some = archives.read_records(index.where("page_id in (2, 5)"), folder, payload=False).collect()
    assert sorted(r.page_id for r in some) == [2, 5] and not any(r.html for r in some)
