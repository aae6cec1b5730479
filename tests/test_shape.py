from collections import Counter

import pytest

import model
from tidewater.operators import shape
from tidewater.sources.tables import read_table

DECLARED = {
    "": {"gender": "s", "name": "o", "location": "o", "email": "s", "login": "o", "dob": "o", "registered": "o", "phone": "s", "cell": "s", "id": "o", "picture": "o", "nat": "s"},
    "name": {"title": "s", "first": "s", "last": "s"},
    "location": {"street": "o", "city": "s", "state": "s", "country": "s", "postcode": "s", "coordinates": "o", "timezone": "o"},
    "location.street": {"number": "i", "name": "s"},
    "location.coordinates": {"latitude": "n", "longitude": "n"},
    "location.timezone": {"offset": "s", "description": "s"},
    "login": {"uuid": "s"},
    "dob": {"date": "s", "age": "i"},
    "registered": {"date": "s", "age": "i"},
    "id": {"name": "s", "value": "s"},
    "picture": {"large": "s", "medium": "s", "thumbnail": "s"},
}


def _obj(record, path):
    cur = record
    for p in [p for p in path.split(".") if p]:
        cur = cur.get(p) if isinstance(cur, dict) else None
    return cur if isinstance(cur, dict) else None


def _lost(kind, v):
    if kind == "o":
        return not isinstance(v, dict)
    if kind == "i":
        return model._int(v) is None
    if kind == "n":
        return model._num(model._text(v)) is None
    return False


@pytest.mark.parametrize("which", ["odd", "sf01"])
def test_shape_audits_match_python_model(spark, request, which):
    folder = request.getfixturevalue(which)
    topic = read_table(spark, folder, "topic_messages")
    undeclared, mistyped = Counter(), Counter()
    for r in topic.select("value").collect():
        if model.silver_row(r.value) is None:
            continue
        rec = model.decode(r.value)
        seen = set()
        for path, members in DECLARED.items():
            o = _obj(rec, path)
            if o is None:
                continue
            prefix = f"{path}." if path else ""
            for k, v in o.items():
                if k not in members:
                    seen.add(prefix + k)
                elif v is not None and _lost(members[k], v):
                    mistyped[prefix + k] += 1
        undeclared.update(seen)
    assert {r.field_path: r.records for r in shape.undeclared_fields(topic).collect()} == dict(undeclared)
    assert {r.field_path: r.records for r in shape.mistyped_fields(topic).collect()} == dict(mistyped)
