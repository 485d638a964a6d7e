"""Vectors and web pages, on small rows made up for the tests."""

import numpy as np

from stridelake.llm import vectors, warc
from stridelake.llm.components import components


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 8))
    x[100:160] = x[5] + 0.2 * rng.normal(size=(60, 8))
    x[200:220] = x[7]
    x[[210, 211]] *= [[1e200], [1e-200]]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 8, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7, [float("inf")] * 8, [1.0, 2.0]]
    rows += [(1000 + i, v) for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    u = x / np.abs(x).max(axis=1)[:, None]
    u /= np.linalg.norm(u, axis=1)[:, None]
    close = u @ u.T >= 0.9
    label = np.arange(300)
    for _ in range(300):
        label = np.where(close, label, 300).min(axis=1)
    want = {i: (int(close[i].sum()) - 1, int(label[i]), bool(label[i] == i)) for i in range(300)}
    want |= {1000 + i: (0, 1000 + i, True) for i in range(len(odd))}
    got = vectors.vector_duplicates(df, chunk_rows=64, sample_rows=50).collect()
    assert {row.vec_id: tuple(row[1:]) for row in got} == want
    assert vectors.vector_duplicates(df.limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(200)] + [(500, 400), (7, 7)]
    got = dict(components(spark.createDataFrame(edges, "a long, b long").repartition(7)).collect())
    assert got == {i: 0 for i in range(1, 201)} | {500: 400}


def test_pages_survive_the_archive(spark, scratch_dir):
    big = "<p>é</p>" * 300
    rows = [(1, "http://a/1", big), (2, None, big), (3, "http://a/3", "x\r\n\r\nWARC/1.1"), (4, "http://a/4", None), (5, "u", "x"), (6, "u", "x"),
            (None, "http://a/0", "y")]
    marked = warc.mark_revisits(spark.createDataFrame(rows, "page_id long, url string, html string"))
    index = warc.write_bundles(marked, scratch_dir)
    got = {row.page_id: row for row in warc.read_bundles(index, scratch_dir).collect()}
    assert {i: row.record_type for i, row in got.items()} == {None: "response", 1: "revisit"} | {i: "response" for i in range(2, 7)}
    assert got[1].refers_to == 2 and got[1].payload_bytes == len(big.encode()) and got[1].payload_digest == got[2].payload_digest
    assert all((got[i].payload or b"").decode() == (html or "") for i, _, html in rows if i != 1)
    one = warc.fetch(index.where("page_id = 3"), scratch_dir).collect()
    assert [bytes(row.payload) for row in one] == [b"x\r\n\r\nWARC/1.1"]
