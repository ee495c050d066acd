"""Settings jobs against brute-force Python over every row of the test tables."""

import pandas as pd
import pytest

from sparkwrangle.plans import settings as m


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    base = f"{data_root}/{request.param}"
    pdf = pd.read_parquet(f"{base}/setting_layers.parquet")
    pdf = pdf.astype(object).where(pdf.notna(), None)
    entries = {}
    for r in pdf.itertuples():
        k = (r.tenant_id, r.layer, r.setting_key)
        cand = (r.updated_at, r.setting_value)
        best = entries.get(k)
        # latest update wins, then the greatest value, NULL counting as greatest
        def rank(c):
            return (c[0], c[1] is None, c[1] or "")
        if best is None or rank(cand) > rank(best):
            entries[k] = cand
    return base, entries


def maps_of(entries):
    out = {}
    for (t, layer, k), (_, v) in entries.items():
        out.setdefault((t, layer), {})[k] = v
    return out


def test_entries_and_maps(spark, case):
    base, entries = case
    got = {(r.tenant_id, r.layer, r.setting_key): r.setting_value for r in m.settings_layer_entries_job(spark, base).collect()}
    assert got == {k: v for k, (_, v) in entries.items()}
    got = {(r.tenant_id, r.layer): (r.settings, r.n_keys) for r in m.settings_layer_maps_job(spark, base).collect()}
    assert got == {k: (v, len(v)) for k, v in maps_of(entries).items()}


def resolved(entries):
    out = {}
    for (t, layer, k), (u, v) in sorted(entries.items(), key=lambda kv: -kv[0][1]):
        out[(t, k)] = (v, layer, u)
    return out


def test_resolve_and_owners(spark, case):
    base, entries = case
    res = resolved(entries)
    got = {(r.tenant_id, r.setting_key): (r.setting_value, r.from_layer) for r in m.settings_resolve_job(spark, base).collect()}
    assert got == {k: (v, layer) for k, (v, layer, _) in res.items()}
    owners = {}
    for (t, k), (v, _, u) in res.items():
        if v is None:
            continue
        cur = owners.get((k, v))
        n = cur[2] + 1 if cur else 1
        best = max([(u, t)] + ([cur[:2]] if cur else []))
        owners[(k, v)] = (best[0], best[1], n)
    got = {(r.setting_key, r.setting_value): (r.tenant_id, r.tenants) for r in m.settings_value_owners_job(spark, base).collect()}
    assert got == {k: (t, n) for k, (_, t, n) in owners.items()}


def test_map_merges(spark, case):
    base, entries = case
    maps = maps_of(entries)
    tenants = {t for t, _ in maps}
    user = {t: maps.get((t, 2)) for t in tenants}
    defaults = {t: maps.get((t, 3)) for t in tenants}
    got = {r.tenant_id: (r.update_merge, r.setdefault_merge) for r in m.settings_user_over_defaults_job(spark, base).collect()}
    exp = {}
    for t in tenants:
        if user[t] is None and defaults[t] is None:
            continue
        u, d = user[t] or {}, defaults[t] or {}
        up = dict(d); up.update(u)
        sd = dict(u); sd.update(d)
        exp[t] = (up, sd)
    assert got == exp
    got = {r.tenant_id: r.changed for r in m.settings_non_default_job(spark, base).collect()}
    exp = {t: {k: v for k, v in user[t].items() if not (k in (defaults[t] or {}) and defaults[t][k] == v)} for t in tenants if user[t] is not None}
    assert got == exp
    got = {(r.tenant_id, r.probe_key): (r.present, r.value) for r in m.settings_probe_job(spark, base).collect()}
    exp = {(t, k): (k in user[t], user[t][k] if k in user[t] else d) for t in tenants if user[t] is not None for k, d in m.PROBES.items()}
    assert got == exp


@pytest.mark.parametrize("name", ["settings_layer_entries", "settings_resolve"])
def test_reference_sql(spark, case, name):
    from tests.oracle import assert_same, duck

    base, _ = case
    assert_same(getattr(m, f"{name}_job")(spark, base), duck(base), getattr(m, f"{name.upper()}_SQL"))
