"""Text files read into numbered lines, and the portal-list readers."""

from metaharvest.sources.lines import read_text_lines
from metaharvest.sources.portals import distinct_portals, read_portal_list


def test_read_text_lines(spark, tmp_path):
    # made-up list files: one ends with a newline, one keeps a CR, one is blank-lined
    (tmp_path / "a.txt").write_bytes(b"http://a.example/\n\n# note\nhttp://a.example/\n")
    (tmp_path / "b.txt").write_bytes(b"http://b.example/\r\nlast-without-newline")
    (tmp_path / "c.txt").write_bytes(b"\n")
    rows = read_text_lines(spark, str(tmp_path / "*.txt")).collect()
    got = sorted((r.path.rsplit("/", 1)[-1], r.line_no, r.line) for r in rows)
    assert got == [
        ("a.txt", 1, "http://a.example/"), ("a.txt", 2, ""), ("a.txt", 3, "# note"),
        ("a.txt", 4, "http://a.example/"),
        ("b.txt", 1, "http://b.example/\r"), ("b.txt", 2, "last-without-newline"),
        ("c.txt", 1, ""),
    ]


def test_portal_readers(spark, tmp_path):
    (tmp_path / "list.txt").write_bytes(b"http://a.example/\n\"http://q.example/\nhttp://a.example/\nHTTP://UP/\n")
    lines = read_text_lines(spark, str(tmp_path / "list.txt")).selectExpr(
        "concat('lists/', 'x.txt') as path", "line_no", "line")
    assert read_portal_list(lines).count() == 4
    got = sorted(tuple(r) for r in distinct_portals(lines).collect())
    assert got == [('"http://q.example/', "lists/x.txt", 2, 1), ("http://a.example/", "lists/x.txt", 1, 2)]
