"""Row comparison helpers for the tests."""

from __future__ import annotations

from datetime import datetime

from tests.alert_model import to_micros


def plain(v):
    if isinstance(v, datetime):
        return to_micros(v)
    if isinstance(v, list):
        return [plain(x) for x in v]
    return v


def rows(df, cols=None) -> list[dict]:
    cols = cols or df.columns
    return [{c: plain(r[c]) for c in cols} for r in df.select(*cols).collect()]


def keyed(items: list[dict], key: list[str]) -> dict:
    out = {}
    for it in items:
        k = tuple(it[c] for c in key)
        assert k not in out, f"duplicate key {k}"
        out[k] = it
    return out


def assert_same(actual: list[dict], expected: list[dict], key: list[str], cols: list[str]):
    a, e = keyed(actual, key), keyed(expected, key)
    missing = sorted(set(e) - set(a), key=repr)[:5]
    extra = sorted(set(a) - set(e), key=repr)[:5]
    assert not missing and not extra, f"missing {missing} extra {extra} (of {len(e)} expected, {len(a)} actual)"
    bad = [(k, {c: (a[k][c], e[k][c]) for c in cols if a[k][c] != e[k][c]}) for k in e
           if any(a[k][c] != e[k][c] for c in cols)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
