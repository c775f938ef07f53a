"""Small made-up inputs for tests: records, recorded calls and catalog rows.

All portals, names and bodies here are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from metaharvest.schemas import API_CALLS

T0 = dt.datetime(2024, 3, 1, 0, 0, 0)


def dataset(id_, resources, **kw):
    """A package_show result object; ``resources`` is a list of (format, url)."""
    d = {
        "id": id_, "name": kw.get("name", f"n-{id_}"), "title": kw.get("title", "T"),
        "author": kw.get("author", "A"), "license_title": kw.get("license_title", "L"),
        "organization": kw.get("organization", {"name": "o", "display_name": "Org"}),
        "groups": kw.get("groups", [{"display_name": "g"}]),
        "tags": kw.get("tags", [{"display_name": "t"}]),
        "resources": [
            {"name": f"r{i}", "description": kw.get("description", f"d{i}"), "format": f, "url": u}
            for i, (f, u) in enumerate(resources)
        ] if resources is not None else None,
        "notes": "ignored",
    }
    return d


class Calls:
    """Builder of recorded api_calls rows."""

    def __init__(self):
        self.rows = []
        self.next_id = 1

    def _add(self, run, portal, action, limit, offset, name, status, body, error=None, at=None):
        cid = self.next_id
        self.next_id += 1
        at = at or T0 + dt.timedelta(seconds=cid)
        self.rows.append((cid, run, portal, action, limit, offset, name, status, body, error, at))
        return cid

    def listing(self, run, portal, names, limit=1000, offset=0, status=200, ok=True):
        body = json.dumps({"success": ok, "result": names})
        return self._add(run, portal, "package_list", limit, offset, None, status, body)

    def show(self, run, portal, name, ds=None, status=200, body=None, error=None):
        if body is None and ds is not None:
            body = json.dumps({"success": True, "result": ds})
        return self._add(run, portal, "package_show", None, None, name, status, body, error)

    def replay_last(self):
        self.rows.append(self.rows[-1])

    def frame(self, spark):
        return spark.createDataFrame(self.rows, API_CALLS)
