"""Jobs without DuckDB SQL, checked against plain-Python versions over the same tables.

The Python versions read the Parquet tables with pyarrow and re-derive each
result line by line; the approximate jobs are checked against exact counts
within their stated error bounds.
"""

from __future__ import annotations

import collections
import json
import math
import os
import re

import pyarrow.parquet as pq
import pytest

from tessera.functions.text import USD_PATTERN
from tessera.plans import contacts, keyed, landing, ledger, people, topics

USD = re.compile(USD_PATTERN)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, test_data_dir):
    return os.path.join(test_data_dir, request.param)


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def lines_of(folder, prefix):
    out = []
    for f in table(folder, "landing_files"):
        if not f["path"].startswith(prefix):
            continue
        body = f["content"][:-1] if f["content"].endswith("\n") else f["content"]
        for i, line in enumerate(body.split("\n") if f["content"] else [], start=1):
            out.append((f["path"], i, line))
    return out


class Repeated(Exception):
    pass


def strict_object(line):
    """The parsed object, Repeated if it repeats a key, None if it is not a JSON object."""

    def hook(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise Repeated()
        return dict(pairs)

    try:
        doc = json.loads(line, object_pairs_hook=hook)
    except Repeated:
        return Repeated
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def loose_object(line):
    try:
        doc = json.loads(line)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def text_of(v):
    if v is None:
        return "null"
    if isinstance(v, (dict, list)):
        return ""
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    return json.dumps(v)


def brute_leaf_pairs(line):
    doc = strict_object(line)
    if doc is None or doc is Repeated:
        return None
    out = {}
    for k, v in doc.items():
        if isinstance(v, str):
            out.pop(k, None)
            out[k] = v
        elif isinstance(v, dict):
            for k2, v2 in v.items():
                out.pop(k2, None)
                out[k2] = text_of(v2)
    return out


@pytest.mark.parametrize("prefix,job", [("people/", people.people_leaf_pairs), ("keyed/", keyed.keyed_attr_pairs)])
def test_leaf_pairs(spark, folder, prefix, job):
    want = set()
    for path, no, line in lines_of(folder, prefix):
        pairs = brute_leaf_pairs(line)
        for k, v in (pairs or {}).items():
            want.add((path, no, k, v))
    got = [tuple(r) for r in job(spark, folder).collect()]
    assert len(got) == len(set(got))
    assert set(got) == want


def test_people_quarantine_and_duplicates(spark, folder):
    lines = lines_of(folder, "people/")
    want = {(p, n, l) for p, n, l in lines if l.strip() and loose_object(l) is None and strict_object(l) is None}
    got = {tuple(r) for r in people.people_quarantine(spark, folder).select("path", "line_no", "line").collect()}
    assert got == want
    counts = collections.Counter(l for _, _, l in lines if l.strip())
    files = collections.defaultdict(set)
    for p, _, l in lines:
        files[l].add(p)
    dup = {(l, c, len(files[l])) for l, c in counts.items() if c >= 2}
    assert {tuple(r) for r in people.people_duplicate_lines(spark, folder).collect()} == dup


def test_people_address_and_amounts(spark, folder):
    flat, amounts = set(), set()
    for p, n, line in lines_of(folder, "people/"):
        doc = loose_object(line)
        if doc is None:
            continue
        txt = {k: (None if doc.get(k) is None else (doc[k] if isinstance(doc[k], str) else json.dumps(doc[k])))
               for k in ("name", "phone", "price")}
        addr = doc.get("address") if isinstance(doc.get("address"), dict) else {}
        sub = {k: (None if addr.get(k) is None else (addr[k] if isinstance(addr[k], str) else json.dumps(addr[k])))
               for k in ("street", "number", "postcode")}
        flat.add((p, n, txt["name"], txt["phone"], txt["price"], sub["street"], sub["number"], sub["postcode"]))
        if txt["price"] is not None:
            for i, m in enumerate(USD.finditer(txt["price"])):
                amounts.add((p, n, i, m.group(0)))
    assert {tuple(r) for r in people.people_address_flat(spark, folder).collect()} == flat
    assert {tuple(r) for r in people.people_all_usd_amounts(spark, folder).collect()} == amounts


def test_people_nth_amount(spark, folder):
    want = collections.Counter()
    for _, _, line in lines_of(folder, "people/"):
        doc = loose_object(line) if line.strip() else None
        if doc is None:
            continue
        vals = [None if doc.get(k) is None else (doc[k] if isinstance(doc[k], str) else json.dumps(doc[k]))
                for k in ("name", "phone", "price")]
        price = vals[2]
        nth = None if price is None else ([m.group(0) for m in USD.finditer(price)] + ["", "", ""])[2]
        want[tuple(vals + [nth])] += 1
    got = collections.Counter(tuple(r) for r in people.people_nth_usd_amount(spark, folder).collect())
    assert got == want


def test_keyed_unknown_keys_and_sample_read(spark, folder):
    sample = json.loads([r for r in table(folder, "dataset_catalog") if r["dataset"] == "keyed_records"][0]["sample_json"])
    want = collections.Counter()
    rows = 0
    for _, _, line in lines_of(folder, "keyed/"):
        if line.strip():
            rows += 1
        doc = loose_object(line)
        if doc is None:
            continue
        found = set()
        for k, v in doc.items():
            if k not in sample:
                found.add(k)
            elif isinstance(sample[k], dict) and isinstance(v, dict):
                found.update(f"{k}.{k2}" for k2 in v if k2 not in sample[k])
        want.update(found)
    assert {tuple(r) for r in keyed.keyed_unknown_keys(spark, folder).collect()} == set(want.items())
    assert keyed.keyed_json_by_sample(spark, folder).count() == rows


def test_approximate_jobs_within_bounds(spark, folder):
    cps = table(folder, "contact_points")
    exact = collections.defaultdict(set)
    for r in cps:
        if r["channel"] is not None and r["value"] is not None:
            exact[r["channel"]].add(r["value"])
    got = {r.channel: r.distinct_values for r in contacts.contact_value_distinct_approx(spark, folder).collect()}
    assert set(got) == set(exact)
    for ch, vals in exact.items():
        assert abs(got[ch] - len(vals)) <= 0.05 * len(vals)
    n = len(cps)
    per = collections.Counter(r["company_id"] for r in cps)
    heavy = {r.company_id: r.rows_est for r in contacts.company_heavy_contacts_approx(spark, folder).collect()}
    assert {c for c, k in per.items() if k >= 0.01 * n} <= set(heavy)
    assert all(per[c] >= 0.005 * n and abs(est - per[c]) <= 0.02 * per[c] for c, est in heavy.items())
    costs = sorted(r["cost"] for r in table(folder, "ledger_entries")
                   if r["cost"] is not None and not math.isnan(r["cost"]))
    for r in ledger.cost_quantiles_approx(spark, folder).collect():
        target = math.ceil(r.q * len(costs))
        ranks = [i + 1 for i, c in enumerate(costs) if c == r.cost]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(costs)
    msgs = collections.defaultdict(set)
    for _, _, line in lines_of(folder, "feed/"):
        tok = line.split(" ", 3)
        if len(tok) == 4:
            msgs[tok[2]].add(tok[3])
    got = {r.component: r.distinct_messages for r in landing.feed_distinct_messages_approx(spark, folder).collect()}
    assert set(got) == set(msgs)
    assert all(abs(got[c] - len(m)) <= 0.05 * len(m) for c, m in msgs.items())


def test_topic_classifier_held_out(spark, folder):
    pred = {r.path: r.predicted for r in topics.post_topic_classifier(spark, folder).collect()}
    files = [f for f in table(folder, "landing_files") if f["path"].startswith("posts/")]
    later = {f["path"] for f in files if f["arrived_at"] >= topics.SPLIT_AT}
    assert set(pred) == later
    train_labels = {f["path"].rsplit("@", 1)[-1][:-4] for f in files if f["arrived_at"] < topics.SPLIT_AT}
    assert set(pred.values()) <= train_labels
    right = sum(p.rsplit("@", 1)[-1][:-4] == lab for p, lab in pred.items())
    assert right >= 0.8 * len(pred)


def _json_kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "bigint"
    if isinstance(v, float):
        return "double"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "struct"


def brute_people_schema(folder):
    """Leaf types as Spark's JSON inference assigns them, for the value kinds the people feed holds."""
    kinds = collections.defaultdict(set)
    broken = False

    def walk(obj, prefix):
        for k, v in obj.items():
            kinds[prefix + k].add(_json_kind(v))
            if isinstance(v, dict):
                walk(v, prefix + k + ".")

    for _, _, line in lines_of(folder, "people/"):
        if not line.strip():
            continue
        doc = strict_object(line)
        if doc is Repeated:
            continue
        if doc is None:
            broken = True
            continue
        walk(doc, "")
    leaves = {}
    for path, ks in kinds.items():
        ks = ks - {"null"}
        if "struct" in ks and ks == {"struct"}:
            continue
        if not ks or "string" in ks or "struct" in ks or "array" in ks:
            leaves[path] = "string"
        elif ks == {"bigint"}:
            leaves[path] = "bigint"
        elif ks <= {"bigint", "double"}:
            leaves[path] = "double"
        else:
            leaves[path] = "string" if len(ks) > 1 else ks.pop()
    structs = {p for p, ks in kinds.items() if ks - {"null"} == {"struct"}}
    if broken:
        leaves["_corrupt_record"] = "string"
    return leaves, structs


def test_people_schema_jobs(spark, folder):
    leaves, structs = brute_people_schema(folder)
    got = {r.field: r.data_type for r in people.people_schema_inference(spark, folder).collect()}
    assert got == leaves
    report = {r.field: (r.found_type, r.status) for r in people.people_record_type_check(spark, folder).collect()}
    for f in ("name", "phone", "address.street", "address.number", "address.postcode"):
        assert report[f][0] == leaves.get(f)
        assert report[f][1] == ("missing" if f not in leaves else ("ok" if leaves[f] == "string" else "mismatch"))
    assert report["address"][1] == ("ok" if "address" in structs else "missing" if "address" not in leaves
                                    else "mismatch")
    top = {f.split(".")[0] for f in leaves if f != "_corrupt_record"}
    cat = [r for r in table(folder, "dataset_catalog") if r["dataset"] == "people"][0]
    declared = {e.strip().split(" ")[0] for e in re.split(r",(?![^()]*\))", cat["declared_columns"]) if e.strip()}
    want = {(n, "declared_only") for n in declared - top} | {(n, "inferred_only") for n in top - declared}
    assert {tuple(r) for r in people.people_declared_vs_inferred(spark, folder).collect()} == want


def test_companies_group_by_shared_addresses(spark, test_data_dir):
    import os

    from tessera.plans import contacts
    from tessera.sources.tables import read_table

    folder = os.path.join(test_data_dir, "sf0.001")
    rows = read_table(spark, folder, "contact_points").select("company_id", "channel", "value").collect()
    group, by_address = {r.company_id: r.company_id for r in rows}, {}
    for r in rows:
        if r.channel and r.channel.strip(" ").lower() == "email" and r.value and r.value.strip(" "):
            by_address.setdefault(r.value.strip(" ").lower(), set()).add(r.company_id)
    changed = True
    while changed:
        changed = False
        for members in by_address.values():
            low = min(group[m] for m in members)
            changed |= any(group[m] != low for m in members)
            group.update({m: low for m in members})
    sizes = collections.Counter(group.values())
    got = {tuple(r) for r in contacts.company_email_groups(spark, folder).collect()}
    assert got == {(c, g, sizes[g]) for c, g in group.items()}


def test_places_nested_json_values(spark, test_data_dir):
    import os

    from tessera.plans import places
    from tessera.sources.tables import node_table

    folder = os.path.join(test_data_dir, "odd")
    want = {}
    for r in node_table(spark, folder).select("parent_id", "node_id", "name").collect():
        want.setdefault(r.parent_id, []).append((r.node_id, r.name))
    order = lambda pairs: sorted(pairs, key=lambda p: (p[0], p[1] is None, p[1] or ""))
    got = places.places_nested_json(spark, folder).collect()
    assert {r[0]: order(tuple(c) for c in next(v for v in r if isinstance(v, list))) for r in got} == {k: order(v) for k, v in want.items()}
