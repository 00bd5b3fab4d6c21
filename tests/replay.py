"""Sequential reference models used by the tests: one change, command or
match at a time, in plain Python."""

from __future__ import annotations

import math

FIELDS = ["name", "category", "brand", "price", "stock", "active"]


def _none(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def replay_catalogue(products: list[dict], changes: list[dict]):
    """Apply changes one at a time; returns (snapshot dict, per-change effects)."""
    state = {p["product_id"]: dict(p) for p in products}
    seen, effects = set(), []
    ordered = sorted((c for c in changes), key=lambda c: (c["changed_at"], c["change_id"]))
    for c in ordered:
        if c["change_id"] in seen:
            continue
        seen.add(c["change_id"])
        pid, op = c["product_id"], c["op"]
        cur = state.get(pid)
        matched = cur is not None
        modified = upserted = False
        if op == "set":
            if cur is None:
                doc = {"product_id": pid, "tags": None, "added_on": None}
                doc.update({f: _none(c.get(f)) for f in FIELDS})
                state[pid] = doc
                upserted = True
            else:
                for f in FIELDS:
                    v = _none(c.get(f))
                    if v is not None:
                        if cur.get(f) != v:
                            modified = True
                        cur[f] = v
        elif op in ("inc", "mul") and c.get("amount") is None:
            pass
        elif op == "inc" and cur is not None:
            old = cur.get("stock")
            new = (old or 0) + c["amount"]
            new = int(new) if new == int(new) else new
            modified = old is None or new != old
            cur["stock"] = new
        elif op == "mul" and cur is not None:
            old = cur.get("price")
            new = (old or 0.0) * c["amount"]
            modified = old is None or new != old
            cur["price"] = new
        elif op == "delete" and cur is not None:
            del state[pid]
            modified = True
        effects.append({"change_id": c["change_id"], "op": op, "matched": matched,
                        "modified": modified, "upserted": upserted})
    return state, effects


def replay_stacks(commands: list[dict]) -> dict:
    """user -> list of pending tasks, top first."""
    stacks: dict = {}
    seen = set()
    for c in sorted(commands, key=lambda c: c["seq"]):
        if c["seq"] in seen:
            continue
        seen.add(c["seq"])
        st = stacks.setdefault(c["user_id"], [])
        if c["op"] == "push":
            st.append(c["task"])
        elif st:
            st.pop()
    return {u: list(reversed(s)) for u, s in stacks.items() if s}
