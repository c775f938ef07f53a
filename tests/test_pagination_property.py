"""Pagination against a brute-force walk over random page sets."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from metaharvest.sources.calls import paginate_dataset_lists, parse_calls

from builders import Calls

LIMIT = 3

page = st.tuples(
    st.sampled_from([0, 3, 6, 9, 12, 4]),          # offset (4 is off the chain)
    st.integers(min_value=0, max_value=LIMIT),      # number of names
    st.booleans(),                                  # good
)


def brute_force(pages):
    """Walk offsets 0, 3, 6, ... taking the good page with the smallest call id."""
    by_offset = {}
    for call_id, (offset, n, good) in pages:
        if good:
            best = by_offset.get(offset)
            if best is None or call_id < best[0]:
                by_offset[offset] = (call_id, n)
    rows, offset = [], 0
    while True:
        if offset not in by_offset:
            return rows, False
        _, n = by_offset[offset]
        rows.extend((offset + i, f"n{offset + i}") for i in range(n))
        if n < LIMIT:
            return rows, True
        offset += LIMIT


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(page, min_size=1, max_size=7))
def test_pagination_matches_brute_force(spark, pages):
    c = Calls()
    numbered = []
    for offset, n, good in pages:
        names = [f"n{offset + i}" for i in range(n)]
        cid = c.listing(1, "http://p.example/", names, limit=LIMIT, offset=offset,
                        status=200 if good else 503, ok=good)
        numbered.append((cid, (offset, n, good)))
    rows, complete = brute_force(numbered)
    got = paginate_dataset_lists(parse_calls(c.frame(spark))).collect()
    assert sorted((r.pos, r.dataset_name) for r in got) == sorted(rows)
    assert {r.complete for r in got} <= {complete}
