"""Change capture on small logs written for the test, and ordered apply
against a sequential model."""

from __future__ import annotations

import json
import random
from datetime import datetime

from partline.operators import apply

SCHEMA = ("seq bigint, log_file string, log_pos bigint, ts timestamp, db string, "
          "tbl string, op string, before string, after string")
T0 = datetime(2024, 3, 1)


def log(spark, rows):
    return spark.createDataFrame(
        [(seq, "bin.000001", seq * 10, T0, "shop", tbl, op,
          None if b is None else json.dumps(b), None if a is None else json.dumps(a))
         for seq, tbl, op, b, a in rows], SCHEMA)


def model(state: dict, actions: list) -> dict:
    """Sequential application: index replaces, update merges into a present
    row, delete removes."""
    rows = {k: dict(v) for k, v in state.items()}
    for _, _, action, key, values, changed in sorted(actions, key=lambda a: (a[0], a[1])):
        if action == "index":
            rows[key] = dict(values)
        elif action == "delete":
            rows.pop(key, None)
        elif key in rows:
            for c in changed:
                rows[key][c] = values[c]
    return rows


def test_ordered_apply_matches_sequential_model(spark):
    rng = random.Random(7)
    cols = ["a", "b"]
    for _ in range(3):
        state = {k: {"a": rng.randint(0, 9), "b": rng.randint(0, 9)} for k in range(5)}
        acts = []
        for seq in range(1, 60):
            key = rng.randint(0, 7)
            kind = rng.choice(["index", "update", "update", "delete"])
            vals = {"a": rng.randint(0, 9), "b": rng.choice([None, rng.randint(0, 9)])}
            changed = sorted(rng.sample(cols, rng.randint(0, 2))) if kind == "update" else None
            acts.append((seq, 0, kind, key, vals, changed))
        st = spark.createDataFrame([(k, v["a"], v["b"]) for k, v in state.items()],
                                   "id bigint, a bigint, b bigint")
        ad = spark.createDataFrame(
            [(k, s, sub, kind, ch, k, v["a"], v["b"]) for s, sub, kind, k, v, ch in acts],
            "_key bigint, seq bigint, sub_seq int, action string, changed array<string>, "
            "id bigint, a bigint, b bigint")
        rows, _ = apply.apply_actions(st, ad, "id", ["id", "a", "b"])
        got = {r.id: {"a": r.a, "b": r.b} for r in rows.collect()}
        assert got == model(state, acts)


def test_rejected_updates_across_buckets(spark):
    rng = random.Random(11)
    acts = []
    for seq in range(1, 200):
        acts.append((rng.randint(0, 3), seq, 0, rng.choice(["index", "update", "update", "delete"])))
    df = spark.createDataFrame([(k, s, sub, a, None) for k, s, sub, a in acts],
                               "_key bigint, seq bigint, sub_seq int, action string, "
                               "changed array<string>")
    want, state = set(), {}
    for k, s, _, a in sorted(acts, key=lambda x: x[1]):
        if a == "update" and state.get(k) in (None, "delete"):
            want.add(s)
        if a != "update":
            state[k] = a
    for bucket in (1, 7, 1000):
        got = {r.seq for r in apply.rejected_updates(df, seq_bucket=bucket).collect()}
        assert got == want


def test_fold_in_two_parts_with_replays_equals_one_fold(spark):
    rng = random.Random(5)
    cols = ["id", "a", "b"]
    state = spark.createDataFrame([(k, rng.randint(0, 9), rng.randint(0, 9)) for k in range(5)],
                                  "id bigint, a bigint, b bigint")
    acts = []
    for seq in range(1, 80):
        k = rng.randint(0, 7)
        kind = rng.choice(["index", "update", "update", "delete"])
        ch = sorted(rng.sample(["a", "b"], rng.randint(0, 2))) if kind == "update" else None
        acts.append((k, seq, 0, kind, ch, k, rng.randint(0, 9), rng.choice([None, rng.randint(0, 9)])))
    rng.shuffle(acts)
    schema = ("_key bigint, seq bigint, sub_seq int, action string, changed array<string>, "
              "id bigint, a bigint, b bigint")
    want = {tuple(r) for r in apply.apply_actions(
        state, spark.createDataFrame(acts, schema), "id", cols)[0].collect()}
    base = apply.fold_state(spark.createDataFrame(acts[:40], schema), "id", cols,
                            apply.as_base(state, "id", cols))
    # The second part repeats some changes of the first, as a replay would.
    final = apply.fold_state(spark.createDataFrame(acts[40:] + acts[5:10], schema), "id", cols,
                             spark.createDataFrame(base.collect(), base.schema))
    assert {tuple(r) for r in apply.live_rows(final, "id", cols).collect()} == want
