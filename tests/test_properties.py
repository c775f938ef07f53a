"""Laws that hold for any catalog, and a generated flatten -> promote round trip."""

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from metaharvest.operators import analytics
from metaharvest.sources.calls import parse_calls
from metaharvest.sources.tables import load_table
from conftest import data_dir


def _total(df):
    return df.agg(F.sum("count")).first()[0] or 0


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_count_laws(spark, sf):
    cat = load_table(spark, data_dir(sf), "dataset_catalog")
    rows = cat.count()
    entries = cat.select(F.explode("resources")).count()
    assert _total(analytics.count_by_format(cat)) == entries
    assert _total(analytics.count_by_country(cat)) == entries
    assert _total(analytics.format_country_matrix(cat)) == entries
    assert _total(analytics.count_by_host(cat)) == entries
    assert _total(analytics.count_by_author(cat)) == rows
    assert _total(analytics.count_by_first_format(cat)) == rows
    assert _total(analytics.count_by_license(cat)) == rows


formats = st.text(alphabet="ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghij0123456789", min_size=1, max_size=6)
hosts = st.text(alphabet="abcdefghij", min_size=1, max_size=8)
tlds = st.sampled_from(["es", "de", "uk", "org", "io", "gov"])
resources = st.lists(st.tuples(formats, hosts, tlds), min_size=1, max_size=6, unique_by=lambda r: r[0])
