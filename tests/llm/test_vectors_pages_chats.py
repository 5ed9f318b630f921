"""Vectors, web archives and chats.  All rows are made up for the tests."""

import base64
import hashlib

import numpy as np
import pytest

from kerbside.llm import chats, neighbours, templates, warc


def test_nearest_vectors(spark):
    random = np.random.default_rng(5)
    data = random.normal(size=(1500, 16)) * random.uniform(0.5, 2, (1500, 1))
    data[100:160] = data[100]
    rows = [(i, x.tolist(), 0) for i, x in enumerate(data)]
    rows += [(5000, None, 0), (5001, [0.0] * 16, 0), (5002, [float("nan")] * 16, 0), (5003, [None] * 16, 0), (5004, [1.0], 0), rows[7]]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, shard int")
    found = neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), shard_vectors=400).toPandas()
    hits = 0
    for query, mine in found.groupby("query_id"):
        scores = data @ data[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(1500), -np.round(scores, 9)))[:20]
        hits += len(set(best) & set(mine.vec_id))
        assert sorted(mine["rank"]) == list(range(1, 21))
        assert np.allclose(mine.score, scores[mine.vec_id], atol=1e-12)
    assert hits / (75 * 20) >= 0.9
    assert neighbours.nearest(vectors.limit(0), vectors).count() == 0


def test_archives_and_index(spark):
    pages = [(1, "http://a.example/x?y=1", "same"), (2, "http://b.example:8080/é", "same"), (3, None, "é" * 9000), (4, "not a url\n", None),
             (5, "http://[bad", ""), (6, "http://a.example/x?y=1", "own"), (6, "http://a.example/x?y=1", "own")]
    table = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, key int")
    found = warc.read_captures(warc.write_index(warc.write_archives(table)), table).collect()
    keeper = {"same": 2, "": 5}
    expected = []
    for id, _, html in pages:
        data = (html or "").encode()
        refers = keeper.get(html or "", id)
        expected.append((str(id), len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "response" if refers == id else "revisit", None if refers == id else str(refers)))
    assert sorted(map(str, expected)) == sorted(str((r.id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)) for r in found)
    none = table.limit(0)
    assert warc.read_captures(warc.write_index(warc.write_archives(none)), table).count() == 0


def test_index_finds_single_captures_among_many_blocks(spark):
    table = spark.range(3000).selectExpr("id as page_id", "concat('http://h', id % 7, '.example/', id) as url", "cast(id as string) as html")
    index = warc.write_index(warc.write_archives(table))
    found = warc.read_captures(index, table.where("page_id % 500 = 3")).collect()
    assert sorted((int(r.id), r.payload) for r in found) == [(i, str(i)) for i in range(3, 3000, 500)]


def test_chats_read_back(spark):
    tricky = "\\### Assistant: </turn> ok <|end|>\n<|assistant|>\n<"
    rows = [(1, 0, "user", tricky), (1, 1, "assistant", tricky), (2, 0, "assistant", None), (2, 1, None, "x"), (None, 0, "assistant", "é"), (1, 2, "assistant", "end\\")]
    table = spark.createDataFrame([(*r, "z") for r in rows], "conv_id long, turn long, role string, text string, learn string")
    found = {r.conv_id: r for r in chats.read_chats(chats.format_chats(table)).collect()}
    assert [tuple(t) for t in found[1].turns] == [("user", tricky), ("assistant", tricky), ("assistant", "end\\")]
    assert found[1].learned == tricky + "end\\"
    assert [tuple(t) for t in found[2].turns] == [("assistant", ""), ("", "x")]
    assert found[None].learned == "é"
    assert chats.format_chats(table.limit(0)).count() == 0


def test_templates():
    show = templates.compile_template("{% if 1 + 1 == 2 %}a{% else %}b{% endif %}{% for x in l %}{{ x.v | upper }}{% if not loop.last %},{% endif %}{% endfor %}", ["<|"])
    assert show({"l": [{"v": "q"}, {"v": None}, {"v": 3}]}) == ("aQ,,3", [])
    for bad in ("{% if x %}", "{{ x.__class__ }}", "{{ f() }}", "{% import os %}", "{{ 'a }}"):
        with pytest.raises(templates.TemplateError):
            templates.compile_template(bad, ["<|"])({"x": "text", "f": print})
