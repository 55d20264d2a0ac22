"""Vector search, vector near-duplicates and page extraction."""

import random
import time

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ordercraft.llm.extraction import block_token, extract_pages, host_templates, main_text, page_blocks
from ordercraft.llm.hnsw import SmallWorld
from ordercraft.llm.search import nearest_neighbours
from ordercraft.llm.vector_duplicates import sufficient_beam, vector_near_duplicates
from ordercraft.llm.vectors import asked_of_indexes, built_indexes

VECTORS = "vec_id long, embedding array<double>, n_links string, vector string"
BAD = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [0.0] * 15, [1.0, 2.0]]


def _vectors(spark, rows):
    return spark.createDataFrame([(i, v, "x", "y") for i, v in enumerate(rows)], VECTORS)


def _crowded(n=900, size=16):
    chance = np.random.default_rng(2)
    points = chance.normal(size=(n, size))
    points[:300] = points[0] + 0.12 * chance.normal(size=(300, size))  # a third are near copies
    points[300:320] = points[300] * chance.uniform(0.5, 2, (20, 1))  # equal directions
    points[320:330] = points[320]  # equal vectors
    return points


def test_links_equal_a_full_comparison(spark):
    points = _crowded()
    got = vector_near_duplicates(_vectors(spark, points.tolist() + BAD)).toPandas().sort_values("vec_id")
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    assert (got["n_links"].to_numpy()[:900] == linked.sum(1)).mean() > 0.99
    roots = np.arange(900)
    for _ in range(50):
        roots = np.array([min(roots[i], roots[linked[i]].min(initial=900)) for i in range(900)])
    assert (got["component_id"].to_numpy()[:900] == roots).mean() > 0.99
    assert got["n_links"][-len(BAD):].eq(0).all() and got["kept"][-len(BAD):].all()
    assert vector_near_duplicates(_vectors(spark, BAD)).count() == len(BAD)
    assert vector_near_duplicates(_vectors(spark, []) ).count() == 0


class Forgetful(SmallWorld):
    """Finds the matches of a large group only, unless the beam is wide enough."""

    enough = 128

    def within(self, queries, least, beam):
        q, at, near = super().within(queries, least, None)
        kept = (at < 300) | (beam is None or beam >= self.enough)
        return q[kept], at[kept], near[kept]


def test_large_groups_do_not_hide_missed_links():
    points = _crowded()
    graph = Forgetful(points / np.linalg.norm(points, axis=1, keepdims=True))
    assert sufficient_beam(graph, 0.95) == 128
    graph.enough = 1 << 20
    assert sufficient_beam(graph, 0.95) is None


def test_neighbours_equal_a_full_comparison(spark):
    points = _crowded()
    vectors = _vectors(spark, points.tolist() + BAD)
    got = nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), 10).toPandas()
    hits = 0
    for query, rows in got.groupby("query_id"):
        rows = rows.sort_values("rank")
        distance = np.sqrt(np.square(points - points[query]).sum(1))
        assert rows["rank"].tolist() == list(range(1, 11)) and query not in set(rows["vec_id"])
        assert np.allclose(rows["score"], distance[rows["vec_id"]], rtol=1e-14)
        distance[query] = np.inf
        hits += len(set(np.lexsort((np.arange(900), distance))[:10]) & set(rows["vec_id"]))
    assert got["query_id"].nunique() == 18 and hits >= 0.9 * 180
    few = _vectors(spark, points[:4].tolist())
    assert nearest_neighbours(few, few, 10).count() == 12
    assert nearest_neighbours(few.limit(0), few, 10).count() == 0


def test_each_vector_length_is_compared(spark):
    points = _crowded()[:60].tolist() + [[1.0, 2.0], [1.0, 2.01], [-3.0, 1.0], [5.0]]
    vectors = _vectors(spark, points)
    links = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vector_near_duplicates(vectors).collect()}
    assert [links[i] for i in range(60, 64)] == [(1, 60), (1, 60), (0, 62), (0, 63)]
    near = nearest_neighbours(vectors, vectors.where("vec_id >= 60"), 10).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["vec_id"]) for r in near] == [(60, 61), (60, 62), (61, 60), (61, 62), (62, 60), (62, 61)]


def _repeated(spark):
    """Rows that repeat, and numbers that stand for two vectors."""
    points = _crowded(400)
    rows = [(i, v) for i, v in enumerate(points.tolist())]
    rows += [rows[5]] * 3 + [(7, points[390].tolist()), (9, [-x for x in points[9].tolist()]), (50, points[51].tolist()), (100, rows[100][1])]
    return spark.createDataFrame([(i, v, "x", "y") for i, v in rows], VECTORS), rows


@pytest.mark.parametrize("shard_rows", [65_536, 40])
def test_repeated_vectors_link_as_in_a_full_comparison(spark, shard_rows):
    table, rows = _repeated(spark)
    different = sorted({(i, tuple(v)) for i, v in rows})
    unit = np.array([v for _, v in different])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    ids = np.array([i for i, _ in different])
    lowest, before = ids.copy(), None
    while before is None or (before != lowest).any():
        before, lowest = lowest, np.array([min(lowest[i], lowest[linked[i]].min(initial=999)) for i in range(len(ids))])
    truth = {d: (int(n), int(c)) for d, n, c in zip(different, linked.sum(1), lowest)}
    want = sorted((i, *truth[i, tuple(v)]) for i, v in rows)
    got = sorted(tuple(r)[:3] for r in vector_near_duplicates(table, 0.95, shard_rows).collect())
    assert len(got) == len(want) and sum(a == b for a, b in zip(got, want)) > 0.99 * len(want)


@pytest.mark.parametrize("shard_rows", [65_536, 40])
def test_repeated_vectors_are_one_neighbour(spark, shard_rows):
    table, rows = _repeated(spark)
    got = nearest_neighbours(table, table.where("vec_id % 50 = 0"), 10, shard_rows).toPandas()
    hits = 0
    for query in range(0, 400, 50):
        point = np.array(min(v for i, v in rows if i == query))
        near = {}
        for i, v in rows:
            if i != query:
                near[i] = min(near.get(i, np.inf), np.sqrt(np.square(np.array(v) - point).sum()))
        own = got[got["query_id"] == query].sort_values("rank")
        assert len(own) == own["vec_id"].nunique() == 10
        hits += len(set(own["vec_id"]) & set(sorted(near, key=lambda i: (near[i], i))[:10]))
    assert hits >= 0.9 * 80


def test_each_shard_is_indexed_once(spark):
    table, _ = _repeated(spark)
    built = spark.sparkContext.accumulator(0)
    entries = table.select(F.col("vec_id").alias("first"), F.col("embedding").alias("vector"))
    indexes = built_indexes(entries, 5, lambda rows: built.add(1) or len(rows))
    asked = asked_of_indexes(indexes, entries.distinct(), 5, 3, lambda size, wanted: pd.DataFrame({"n": [size * len(wanted)]}), "n long")
    assert asked.agg(F.sum("n")).first()[0] == entries.count() * entries.distinct().count()
    assert built.value == 5


ARTICLE = "<article><h1>A &amp; B</h1><p>One <b>tw</b>o.<br>three<p>four\n\t five</article>"
PAGE = f"""<html><head><title>t</title><script>var a = "</p><article>no";</script></head><body><nav><li>Home</nav>
<div class="cookie-notice">We use cookies</div>{ARTICLE}<section id=comments><p>First!</p></section><footer>me</footer>"""


def _pages(spark, rows):
    return spark.createDataFrame([(i, u, h, "x", "y") for i, (u, h) in enumerate(rows)], "page_id long, url string, html string, host string, main string")


def test_article_text(spark):
    rows = [("http://a.example/1", PAGE), (None, PAGE), ("not a url", ARTICLE), ("http://a.example/2", None), ("http://a.example/2", "")]
    texts = [r["text"] for r in extract_pages(_pages(spark, rows)).orderBy("page_id").collect()]
    assert texts == ["A & B One two. three four five"] * 3 + ["", ""]
    assert extract_pages(_pages(spark, [])).count() == 0


def test_template_is_deduced_without_an_article(spark):
    page = "<body><div class=top>Site name</div><div class=post><p>{0} is the subject of text number {0}.</p><p>Read more</p></div><div class=side>Weather {0}</div>"
    got = extract_pages(_pages(spark, [(f"http://b.example/{i}", page.format(i)) for i in range(12)])).orderBy("page_id").collect()
    assert [r["text"] for r in got] == [f"{i} is the subject of text number {i}." for i in range(12)]


def _texts(spark, page, n=12):
    got = extract_pages(_pages(spark, [(f"http://c.example/{i}", page.format(i)) for i in range(n)]))
    return [r["text"] for r in got.orderBy("page_id").collect()]


def test_template_decides_inside_articles(spark):
    page = "<body><article id=post-{0}><h1>Title {0}</h1><p>Text number {0} is here.</p><p>Read more of our stories.</p></article>"
    assert _texts(spark, page) == [f"Title {i} Text number {i} is here." for i in range(12)]
    assert _texts(spark, page.replace("{0}", "0")) == ["Title 0 Text number 0 is here. Read more of our stories."] * 12


def test_text_outside_short_articles_is_kept(spark):
    page = "<body><div class=text><p>The long story with number {0} is told here, from its start to its end.</p></div><article>Teaser {0}</article>"
    assert _texts(spark, page) == [f"The long story with number {i} is told here, from its start to its end." for i in range(12)]


def test_names_that_only_contain_a_listed_word(spark):
    page = """<body class="has-sidebar share"><div class="content-with-sidebar"><article class="post comments-open related">
    <p>Text number {0} is here.</p></article></div><div class="big sidebar">Other {0}.</div>"""
    assert _texts(spark, page, 2) == ["Text number 0 is here.", "Text number 1 is here."]


def test_all_parts_of_a_split_article_are_kept(spark):
    parts = "<div class=intro><h1>Story {0}</h1></div><div class=text><p>It is long story {0}.</p><table><tr><td>Some cell<td>number {0} of a table that holds more text than all else</table><p>End {0}.</p></div>"
    want = [f"Story {i} It is long story {i}. Some cell number {i} of a table that holds more text than all else End {i}." for i in range(12)]
    page = f"<body><div class=top>Site name</div><div>{parts}</div><div class=side>Weather {{0}}</div>"
    assert _texts(spark, page.replace("Some cell", "Some cell {0}")) == [w.replace("Some cell", f"Some cell {i}") for i, w in enumerate(want)]


def test_repeated_articles_are_kept(spark):
    page = "<body><div class=top>Site name</div><article><h1>Town {0}</h1>" + "".join(f"<p>Paragraph {k} is told on every page.</p>" for k in range(5)) + "</article>"
    assert _texts(spark, page) == [f"Town {i} " + " ".join(f"Paragraph {k} is told on every page." for k in range(5)) for i in range(12)]


def test_texts_out_of_step_with_all_containers_are_no_template(spark):
    """Most pages quote one sentence: as often as no container, so it belongs to the articles."""
    page = "<body><div class=top>Site name</div><div class=text><p>Story {0} is told here at some length.</p>{1}<p>Read more</p></div>"
    rows = [(f"http://d.example/{i}", page.format(i, "<p>To be or not to be.</p>" if i % 4 else "")) for i in range(12)]
    got = [r["text"] for r in extract_pages(_pages(spark, rows)).orderBy("page_id").collect()]
    assert got == [f"Story {i} is told here at some length." + (" To be or not to be." if i % 4 else "") for i in range(12)]


def _template(pages, least=4):
    """Classes by whole occurrence vectors and the order in each page, in one process."""
    streams = [[block_token(b) for b in page_blocks(p)] for p in pages]
    vector = {t: tuple(s.count(t) for s in streams) for s in streams for t in s}
    classes = {}
    for token, v in vector.items():
        classes.setdefault(v, set()).add(token)
    fixed = set()
    for v, tokens in classes.items():
        held = {p for p, n in zip(pages, v) if n}
        if len(pages) < least or 2 * sum(n > 0 for n in v) < len(pages) or len(held) < 2 or len({t % 2 for t in tokens}) < 2:
            continue
        ahead = {t: set() for t in tokens}
        for stream in streams:
            own = [t for t in stream if t in tokens]
            for before, token in zip([None, *own], own):
                ahead[token].add(before)
        fixed |= {t for t in tokens if t % 2 and len(ahead[t]) == 1}
    return fixed


def test_templates_equal_a_full_deduction(spark):
    chance, rows = random.Random(6), []
    for host in range(12):
        parts = [f"<div class=c{k}>Fixed {k}.</div>" for k in range(4)] + [f"<ul><li>Item {k}</ul>" for k in range(2)]
        for i in range(chance.randrange(1, 14)):
            own = [p for p in parts if chance.random() < 0.97]
            if host % 4 == 0 and chance.random() < 0.3:
                chance.shuffle(own)
            rows.append((f"h{host}", "".join(own) + f"<section><p>Own {chance.randrange(6)}.<p>Own {i}.</section>" * chance.randrange(3)))
    got = {r["host"]: set(r["fixed"]) for r in host_templates(spark.createDataFrame(rows, "host string, html string")).collect()}
    want = {h: _template([p for g, p in rows if g == h]) for h in {h for h, _ in rows}}
    assert got == {h: t for h, t in want.items() if t} and len(got) > 2


@pytest.mark.parametrize("inside, text", [
    ("<p data-x=Don't>First paragraph here.</p><p>Second one isn't lost.</p>", "First paragraph here. Second one isn't lost."),
    ('<p title="5" tall">Text.</p>', "Text."), ("<p title='a>b' >Text.</p><br/><hr / >x", "Text. x"), ("1 < 2 <3 & 4 > 3", "1 < 2 <3 & 4 > 3"),
    ("<p data-id=footer data-class=ad title=\"class=ad\">Text.</p>", "Text."), ("a<!-- > -- --> b<!-- c", "a b"), ("a <b c", "a"), ("a</ >b</p>c", "ab c"),
    ("<SCRIPT x='</script>'>var a = '<p>'</Script >a<title>b", "a"),
])
def test_markup_by_the_rules(inside, text):
    assert main_text(f"<article>{inside}", None) == text


@pytest.mark.parametrize("piece", ["<div ", "<div x='", '<a b="1>" ', "<", "<!-", "</", "<script>", "<p>a", "<a =", "<div>"])
def test_broken_markup_takes_little_time(piece):
    began = time.monotonic()
    main_text("<article>" + piece * (200_000 // len(piece)), None)
    assert time.monotonic() - began < 5
