"""Brute-force models of the merges: plain Python folds, one change at a time.

They define the expected results the Spark operators are tested against.
Rows are tuples in snapshot column order with the key first.
"""

from __future__ import annotations

from collections import Counter, defaultdict

VALID = {"I", "U", "D"}


def _patch(row, upd):
    return tuple(u if (u is not None and u == u) else r for r, u in zip(row, upd))


def phased_fold(snapshot, changes, batch_of, op_of, row_of, seq_of=None):
    """Apply batches in ascending order with the three phases.

    ``changes`` is any iterable; ``batch_of``/``op_of``/``row_of`` pick the
    batch number, change code and table row of a change.
    """
    table = list(snapshot)
    by_batch = defaultdict(list)
    for c in changes:
        by_batch[batch_of(c)].append(c)
    for b in sorted(by_batch):
        batch = [c for c in by_batch[b] if op_of(c) in VALID]
        ins = [row_of(c) for c in batch if op_of(c) == "I"]
        table = list(dict.fromkeys(table + ins))
        dels = {row_of(c)[0] for c in batch if op_of(c) == "D"}
        table = [r for r in table if r[0] not in dels]
        ups, up_seq = {}, {}
        for c in batch:
            if op_of(c) == "U":
                k = row_of(c)[0]
                if k in ups and (seq_of is None or up_seq[k] != seq_of(c)):
                    raise ValueError("two updates for one key in a batch")
                ups[k] = row_of(c)
                up_seq[k] = seq_of(c) if seq_of else None
        table = [_patch(r, ups[r[0]]) if r[0] in ups else r for r in table]
    return Counter(table)


def ordered_fold(snapshot, changes, seq_of, op_of, row_of):
    """Apply valid changes one by one in ascending sequence number."""
    state = defaultdict(list)
    for r in dict.fromkeys(snapshot):
        state[r[0]].append(r)
    seen = {}
    for c in changes:
        seen.setdefault(seq_of(c), c)
    for s in sorted(seen):
        c = seen[s]
        op, row = op_of(c), row_of(c)
        if op not in VALID:
            continue
        k = row[0]
        if op == "I":
            state[k] = [row]
        elif op == "D":
            state[k] = []
        else:
            state[k] = [_patch(r, row) for r in state[k]]
    return Counter(r for rows in state.values() for r in rows)


def stream_fold(snapshot, changes, batch_of, seq_of, op_of, row_of):
    """Replica fed batch by batch; a change is late when its sequence number
    is not above the highest one an earlier batch brought for its key."""
    state = defaultdict(list)
    for r in dict.fromkeys(snapshot):
        state[r[0]].append(r)
    memory = {}
    by_batch = defaultdict(dict)
    for c in changes:
        by_batch[batch_of(c)].setdefault(seq_of(c), c)
    rejected = []
    for b in sorted(by_batch):
        seen = {}
        for s in sorted(by_batch[b]):
            c = by_batch[b][s]
            op, row = op_of(c), row_of(c)
            if op not in VALID:
                rejected.append((s, "unknown_op"))
                continue
            k = row[0]
            seen[k] = max(seen.get(k, s), s)
            if k in memory and s <= memory[k]:
                rejected.append((s, "late"))
                continue
            if op == "I":
                state[k] = [row]
            elif op == "D":
                state[k] = []
            else:
                state[k] = [_patch(r, row) for r in state[k]]
        for k, s in seen.items():
            memory[k] = max(memory.get(k, s), s)
    return Counter(r for rows in state.values() for r in rows), rejected


def history_fold(snapshot, changes, seq_of, op_of, row_of, time_of):
    """Row versions under a commit-order fold: (row, valid_from, valid_to)."""
    state = defaultdict(list)  # key -> list of [row, valid_from]
    for r in dict.fromkeys(snapshot):
        state[r[0]].append([r, None])
    closed = []
    seen = {}
    for c in changes:
        seen.setdefault(seq_of(c), c)
    for s in sorted(seen):
        c = seen[s]
        op, row, t = op_of(c), row_of(c), time_of(c)
        if op not in VALID:
            continue
        k = row[0]
        cur = state[k]
        if op == "D":
            closed += [(r, f, t) for r, f in cur]
            state[k] = []
        elif op == "I":
            keep = next((v for v in cur if v[0] == row), None)
            closed += [(r, f, t) for v in cur if v is not keep for r, f in [v]]
            state[k] = [keep] if keep is not None else [[row, t]]
        else:
            nxt = []
            for r, f in cur:
                p = _patch(r, row)
                if p == r:
                    nxt.append([r, f])
                else:
                    closed.append((r, f, t))
                    nxt.append([p, t])
            state[k] = nxt
    out = closed + [(r, f, None) for rows in state.values() for r, f in rows]
    return Counter(out)
