"""Page text and vector links, on rows made up for the test."""

from __future__ import annotations

import numpy as np

from quakelens.llm import page_text, similar_vectors

PAGE = """<!doctype html><html><head><title>T {n}</title><style>p {{}}</style><script>var t = "</p>";</script></head><body>
<nav><ul><li><a href="/">Home {n}</a><li>More</ul></nav><div class="cookie-notice">We use cookies</div>
<{main}><h1>Title&nbsp;{n}</h1><p>First <b>bold</b>er&amp;<br>line {n}<p>Second &eacute; <aside>Aside</aside>
<form><input type=text>Search</form><ul><li>one<li>two</ul><div id=comments><p>Reader says</div></{main}>
<footer>&copy; {n}</footer></body></html>"""
WANTED = "Title {n} First bolder& line {n} Second é one two"


def test_main_text_with_and_without_a_named_element(spark):
    pages = [(n, f"http://{host}/{n}", PAGE.format(n=n, main=main)) for host, main, numbers in (
        ("a.example", "article", range(0, 250)), ("b.example", "div", range(300, 303)), ("c.example", "main", [400])) for n in numbers]
    odd = [(500, None, None), (501, "no host", ""), (502, "http://a.example/x", "plain words"), (503, "http://a.example/y", "<p>cut <b"),
           (504, None, "<script>never closed <p>x"), (None, None, "<p>a &lt; b < c</p>")]
    df = spark.createDataFrame(pages + odd, "page_id long, url string, html string")
    got = {r["page_id"]: r for r in page_text.main_texts(df).collect()}
    assert len(got) == len(pages) + len(odd)
    for n, url, _ in pages:
        assert (got[n]["text"], got[n]["url"]) == (WANTED.format(n=n), url)
    assert [got[n]["text"] for n in (500, 501, 502, 503, 504, None)] == ["", "", "plain words", "cut", "", "a < b < c"]
    assert all(r["n_chars"] == len(r["text"]) for r in got.values())
    assert page_text.main_texts(df.limit(0)).collect() == []


def test_everything_beside_long_paragraphs_is_kept():
    page = ("""<body><div class=logo>Site</div><div class=top><ul><li><a href="/">Start</a></ul></div><div class=text><h1>Title {n}</h1>
<div><p>{long}</p></div><ul><li>one<li>two</ul><blockquote>Quote</blockquote><table><tr><td>cell</table><h2>End</h2></div>
<div class=sidebar>Aside</div></body>""")
    long = [f"{n} long paragraph " * 50 for n in range(5)]
    wanted = [" ".join(f"Title {n} {x} one two Quote cell End".split()) for n, x in enumerate(long)]
    pages = [page.format(n=n, long=x) for n, x in enumerate(long)]
    assert page_text.extract(pages) == wanted
    named = ["<body><article>Text</article></body>"] * 9
    assert page_text.extract([*named, pages[0]])[-1] == f"Site Start {wanted[0]}"
    assert page_text.extract([f"<div><h1>T</h1><p>{long[0]}</p><ul><li>x</ul></div>"]) == [f"T {long[0].strip()} x"]


def test_vector_links_equal_brute_force(spark):
    random = np.random.default_rng(1)
    base = random.normal(size=(60, 16))
    near = np.concatenate([base[:20] + random.normal(scale=s, size=(20, 16)) for s in (0.05, 0.15, 0.25, 0.35)])
    crowd = base[40] + random.normal(scale=0.1, size=(150, 16))
    rows = [x.tolist() for x in np.concatenate([base, near, crowd, base[:5], 3 * base[:5]])]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15, [1.0, 2.0], [1.0, 2.0]]
    ids = {i * 7 % 1009: x for i, x in enumerate(rows + odd)}
    units = {i: similar_vectors.vector_of(x) for i, x in ids.items()}
    close = lambda a, b: a is not None and b is not None and len(a) == len(b) and a @ b >= 0.95
    links = {i: {j for j in ids if i != j and close(units[i], units[j])} for i in ids}
    label = {i: i for i in ids}
    for _ in range(50):
        label = {i: min([label[i], *(label[j] for j in links[i])]) for i in ids}
    df = spark.createDataFrame([(i, x, 0) for i, x in ids.items()], "vec_id long, embedding array<double>, component int")
    similar = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in similar_vectors.linked_vectors(df).collect()}
    assert similar == {i: (len(links[i]), label[i], label[i] == i) for i in ids}
    members = df.limit(0)
    assert similar_vectors.linked_vectors(members).collect() == []


def test_isolated_pairs_are_found_among_many_vectors(spark):
    """Windows of one neighbour stand for a table that is many times as large."""
    random = np.random.default_rng(3)
    one, other = random.normal(size=(2, 10_000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (other * one).sum(axis=1, keepdims=True) * one
    other *= np.sqrt(1 - 0.951**2) / np.linalg.norm(other, axis=1, keepdims=True)
    rows = [(i, x.tolist()) for i, x in enumerate(np.concatenate([one, 0.951 * one + other]))]
    sketched = similar_vectors.sketches(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).cache()
    found = similar_vectors.candidates(sketched, neighbours=1).where("a - b = 10000").count()
    assert found >= 0.99 * 10_000


def test_pairs_inside_a_crowd_are_found(spark):
    """Vectors made up for the test: a crowd at cosine 0.8 to each other that hides 3,000 closer pairs, beside others."""
    random = np.random.default_rng(4)
    away = lambda n: random.normal(size=(n, 64)) / 8
    one = away(3000)
    other = 0.78 * one + np.sqrt(1 - 0.78**2) * away(3000)
    centre = np.eye(64)[0]
    rows = np.concatenate([np.sqrt(0.8) * centre + np.sqrt(0.2) * np.concatenate([one, other]), away(2000)])
    units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    links = [(units[i : i + 1000] @ units.T >= 0.95).sum(axis=1) - 1 for i in range(0, len(units), 1000)]
    df = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(rows)], "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r["n_links"] for r in similar_vectors.linked_vectors(df).collect()}
    expected = np.concatenate(links)
    assert expected.sum() > 4000 and all(found[i] <= n for i, n in enumerate(expected))
    assert sum(found.values()) >= 0.95 * expected.sum()


def test_every_vector_counts_for_the_mean_of_its_crowd(spark):
    """Vectors made up for the test: one large crowd and forty small ones, with few seeds at a time."""
    random = np.random.default_rng(6)
    of = np.concatenate([np.zeros(400, int), np.repeat(np.arange(1, 41), 5)])
    units = np.eye(48)[of] + random.normal(scale=0.03, size=(len(of), 48))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    df = spark.createDataFrame([(i, bytearray(u.tobytes())) for i, u in enumerate(units)], "vec_id long, unit binary")
    placed = similar_vectors.in_crowds(df, seeds=15).cache()
    members = {}
    for r in placed.collect():
        members.setdefault(r["crowd"], set()).add(r["vec_id"])
    assert sorted(map(sorted, members.values())) == [np.flatnonzero(of == c).tolist() for c in range(41)]
    means = {r["crowd"]: np.frombuffer(r["mean"]) for r in similar_vectors.crowd_means(placed).collect()}
    assert all(np.allclose(means[c], units[sorted(m)].mean(axis=0)) for c, m in members.items()) and len(means) == 41


def test_large_components_are_counted_in_blocks(spark):
    random = np.random.default_rng(2)
    units = random.normal(size=(90, 8)) * 0.2 + 1
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    copies = random.integers(1, 4, 90)
    rows = [(0, i, bytearray(u.tobytes()), int(c)) for i, (u, c) in enumerate(zip(units, copies))]
    members = spark.createDataFrame(rows, "component long, vec_id long, unit binary, copies long")
    close = (units @ units.T >= 0.97).astype(int)
    np.fill_diagonal(close, 0)
    got = {r["vec_id"]: r["linked"] for r in similar_vectors.count_links(members, 0.97, block=20).collect()}
    assert got == dict(enumerate((close @ copies).tolist()))
