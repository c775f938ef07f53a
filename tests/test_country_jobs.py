"""Country jobs against DuckDB hosts and labels mapped through the code table."""

from collections import Counter

import pytest

from metaharvest import queries
from metaharvest.functions.countries import country_names

from compare import duck_rows, spark_rows
from conftest import data_dir

# Every map entry, stated in DuckDB.
ENTRIES = r"""
SELECT id, e.key AS format, e.value AS url
FROM (SELECT id, unnest(map_entries(resources)) AS e FROM dataset_catalog)
"""


def _host(url: str | None) -> str:
    """What follows the first http(s) scheme, up to a colon, caret or slash."""
    starts = [(url.find(s), len(s)) for s in ("http://", "https://") if s in (url or "")]
    if not starts:
        return ""
    at, size = min(starts)
    rest = url[at + size :]
    return rest[: min((rest.find(c) for c in ":^/" if c in rest), default=len(rest))]


def _label(host: str) -> str:
    pieces = host.split(".")
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces[-1].upper() if pieces else ""


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_country_lookup_and_counts(spark, sf):
    names = country_names(spark)
    folder = data_dir(sf)
    want = []
    for id_, fmt, url in duck_rows(ENTRIES, folder):
        host = _host(url)
        label = _label(host)
        want.append((id_, fmt, url, host, names.get(label, label)))
    assert spark_rows(queries.url_country_lookup(spark, folder)) == sorted(want, key=repr)
    counts = Counter(row[4] for row in want)
    got = {r.country: r["count"] for r in queries.count_by_country(spark, folder).collect()}
    assert got == dict(counts)
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:20]
    assert [(r.country, r["count"]) for r in queries.preview_country_counts(spark, folder).collect()] == top


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matrix_and_distinct_hosts(spark, sf):
    names = country_names(spark)
    folder = data_dir(sf)
    hosts = [(fmt, _host(url)) for _, fmt, url in duck_rows(ENTRIES, folder)]
    entries = [(fmt, host, names.get(_label(host), _label(host))) for fmt, host in hosts]
    matrix = Counter((fmt, country) for fmt, _, country in entries)
    got = {(r.format, r.country): r["count"] for r in queries.format_country_matrix(spark, folder).collect()}
    assert got == dict(matrix)
    exact = {}
    for _, host, country in entries:
        exact.setdefault(country, set()).add(host)
    approx = {r.country: r.hosts for r in queries.approx_distinct_hosts_by_country(spark, folder).collect()}
    assert set(approx) == set(exact)
    for country, hosts in exact.items():
        assert abs(approx[country] - len(hosts)) <= 0.1 * len(hosts)
