"""Text outputs checked against plain Python on the landed tables."""

import json
import os

import pytest

from pegwatch.operators import reports as RP
from pegwatch.operators.health import peg_health
from pegwatch.operators.rolling import zscore_population
from pegwatch.operators.summary import records_json
from pegwatch.sources import read_snapshots, read_ticks, table_path


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_records_json_matches_python(spark, base):
    snaps = read_snapshots(spark, table_path(base, "snapshots"))
    expected = {}
    for r in snaps.collect():
        expected.setdefault(r["timestamp"], []).append((r["token_symbol"], r["price"], r["deviation_from_peg"]))
    got = {r["timestamp"]: json.loads(r["records"]) for r in records_json(snaps).collect()}
    assert got.keys() == expected.keys()
    for ts, recs in expected.items():
        want = [{"token": t, "price": p, "deviation_from_1": d} for t, p, d in sorted(recs)]
        assert got[ts] == want


def _newest(rows):
    best = {}
    for r in rows:
        key = (r["timestamp"], float("-inf") if r["price"] is None else r["price"])
        if r["token"] not in best or key > best[r["token"]][0]:
            best[r["token"]] = (key, r)
    return {t: v[1] for t, v in best.items()}


def _fmt(v, digits, prefix="", suffix=""):
    return None if v is None else f"{prefix}{v:.{digits}f}{suffix}"


def test_format_metrics_and_labels_match_python(spark, base):
    health = peg_health(read_ticks(spark, table_path(base, "ticks")))
    z = zscore_population(health)
    h_new = _newest(health.collect())
    z_new = _newest(z.collect())
    got = {r["token"]: r for r in RP.format_metrics(health, z).collect()}
    labels = {r["token"]: r for r in RP.status_labels(health, z).collect()}
    assert got.keys() == h_new.keys() == labels.keys()
    for token, h in h_new.items():
        zr = z_new.get(token)
        g = got[token]
        assert g["price_text"] == _fmt(h["price"], 6, "$")
        assert g["deviation_text"] == _fmt(h["deviation_from_peg"], 6)
        assert g["pct_text"] == _fmt(h["deviation_from_peg_pct"], 4, suffix="%")
        assert g["mean_text"] == (None if zr is None else _fmt(zr["rolling_mean_24h"], 6))
        assert g["stddev_text"] == (None if zr is None else _fmt(zr["rolling_stddev_24h"], 6))
        assert g["zscore_text"] == (None if zr is None else _fmt(zr["zscore"], 3))
        assert labels[token]["peg_label"] == h["peg_status"].capitalize()
        assert labels[token]["zscore_label"] == ("Unknown" if zr is None else zr["zscore_status"].capitalize())
