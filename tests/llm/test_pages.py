"""Page texts: markup rules, differences between neighbouring pages, and odd rows. All pages are made up."""

from __future__ import annotations

import random

from paintflow.llm.pages import extract, page_lines, shared_lines


def texts(html):
    return [line.text for line in page_lines(html)]


def test_markup():
    assert texts("<p>a <b>b</b>c<br>d\n e</p>f &amp; g &lt;p&gt; &#233; &am") == ["a bc d e", "f & g <p> é &am"]
    assert texts('<nav>x<ul><li>y</ul></nav>a<!-- <p>no --><script>"</p>"</script><div class="ad"><div>z</div>w</div>b<style>p{}') == ["a", "b"]
    assert texts('a<div class="cookie-notice">x<div>y</div>z</div>b') == ["a", "b"]
    assert texts('<div class="page with-sidebar">a</div><p hidden>x<p>b<section id=comments><article>x</article></section>c') == ["a", "b", "c"]
    assert texts('<article><header><h1>T</h1></header>a<span class="ad">x</span><footer>y</footer></article>') == ["T", "a"]
    assert texts('<a title="1 > 0">a</a> < b <c') == ["a < b <c"]
    assert texts("") == texts("<p><div>") == texts("<form>never closed") == []


def test_longest_common_subsequence():
    def length(a, b):
        row = [0] * (len(b) + 1)
        for x in a:
            last = 0
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], last + 1 if x == y else max(row[j], row[j - 1])
        return row[-1]

    rng = random.Random(1)
    for _ in range(300):
        a, b = (rng.sample("abcdefghijkl", rng.randint(0, 12)) for _ in range(2))
        shared = sorted(shared_lines(a, b))
        assert len(shared) == length(a, b)
        kept = iter(b)
        assert all(a[place] in kept for place in shared)
    assert len(shared_lines(["x"] * 5000, ["x"] * 4000)) == 4000


def test_template_lines_go_and_articles_stay(spark):
    frame = "<div>Site name</div><p>{}</p><p>{}</p><div>All rights reserved</div>"
    article = "<div>Site name</div><article><h1>{}</h1><p>Same words</p></article>"
    rows = [
        (1, "https://a.example.com/x/1", frame.format("one", "more")),
        (2, "https://a.example.com/x/2?q=1", frame.format("two", "more two")),
        (2, "https://a.example.com/x/2?q=1", frame.format("two", "more two")),
        (3, "http://b.example.com/1", article.format("A")),
        (4, "http://b.example.com/2", article.format("B")),
        (5, "http://c.example.com/", frame.format("alone", "here")),
        (6, "http://c.example.com/#top", None),
        (None, None, "<p>no address"),
        (None, "not a url", ""),
    ]
    table = spark.createDataFrame([(*row, "x") for row in rows], "page_id long, url string, html string, text string")
    got = [(r.page_id, r.text, r.n_chars) for r in extract(table.coalesce(1)).collect()]
    want = [(1, "one more"), (2, "two more two"), (2, "two more two"), (3, "A Same words"), (4, "B Same words"), (5, "Site name alone here All rights reserved"), (6, ""), (None, "no address"), (None, "")]
    assert sorted(got, key=repr) == sorted([(i, text, len(text)) for i, text in want], key=repr)
    assert extract(table.limit(0)).count() == 0


def test_text_outside_teaser_articles_stays(spark):
    page = "<div>Site name</div><div><p>{0} text</p></div><article>Teaser</article>"
    rows = [(i, f"http://a.example.com/{i}", page.format(word)) for i, word in enumerate(["first", "second"])]
    found = extract(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1))
    assert sorted(r.text for r in found.collect()) == ["first text Teaser", "second text Teaser"]


def test_copies_under_other_addresses_are_passed_over(spark):
    frame = "<div>Site name</div>{}<div>All rights reserved</div>"
    words = {i: f"<p>{text}</p>" for i, text in enumerate(["The first page has this text.", "Another one says something else.", "And a third is about the weather."])}
    rows = [(f"http://a.example.com/{i}{end}", frame.format(text)) for i, text in words.items() for end in ("", "/", ".html", "/print")]
    rows += [("http://a.example.com/0/plain", words[0]), ("http://a.example.com/1/empty", frame.format(""))]
    rows += [(f"http://b.example.com/show?id={i}", frame.format(text)) for i, text in words.items()]
    table = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "page_id long, url string, html string")
    got = {r.url: r.text for r in extract(table.coalesce(1)).collect()}
    assert got == {url: html.removeprefix("<div>Site name</div>").removesuffix("<div>All rights reserved</div>")[3:-4] for url, html in rows}


def test_pages_are_compared_across_partitions(spark):
    words = [f"Text number {i} of this site." for i in range(40)]
    rows = [(i, f"http://a.example.com/{i:02}", f"<div>Site name</div><p>{text}</p>") for i, text in enumerate(words)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    before = {name: spark.conf.get(name) for name in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", 40)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        assert [r.text for r in extract(table).sort("page_id").collect()] == words
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
