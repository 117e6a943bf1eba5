"""Property tests: random markup is extracted as the plain-Python rules say.

Bodies are random strings over an alphabet rich in markup characters (made up
for the test); many blocks go into one Spark job per example.
"""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from linkrank.operators import wiki as WK
from tests import brute

ALPHABET = list("[[[]]]|#:,&'.-{} \n\rAbcÜñ_1") + ["&amp;", "[[", "]]", "http://"]

bodies = st.lists(st.lists(st.sampled_from(ALPHABET), max_size=60).map("".join), min_size=1, max_size=40)
titles = st.lists(st.sampled_from(["A", "B c", "Ünï", "D\tE", "F"]), min_size=1, max_size=40)


def _records(body_list, title_list):
    return [
        (i, f"<page><title>{title_list[i % len(title_list)]}</title><revision><text>{body}</text></revision></page>")
        for i, body in enumerate(body_list)
    ]


@settings(max_examples=6, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(body_list=bodies, title_list=titles)
def test_edges_equal_plain_python(spark, body_list, title_list):
    rows = _records(body_list, title_list)
    dump = spark.createDataFrame(rows, "record_id BIGINT, record STRING")
    actual = Counter((r.src, r.dst) for r in WK.link_edges(dump).collect())
    expected = Counter(brute.edges_of_blocks([{"record_id": i, "record": r} for i, r in rows]))
    assert actual == expected


@settings(max_examples=4, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(body_list=bodies, title_list=titles)
def test_tokens_equal_plain_python(spark, body_list, title_list):
    rows = _records(body_list, title_list)
    dump = spark.createDataFrame(rows, "record_id BIGINT, record STRING")
    actual = Counter(r.token for r in WK.extract_link_tokens(WK.extract_pages(dump)).collect())
    expected = Counter(t for _, r in rows for t in brute.tokens_of(brute.body_of(r)))
    assert actual == expected
