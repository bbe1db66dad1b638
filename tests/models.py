"""Plain-Python models of the order-dependent jobs, used to check them.

Each walks the rows one by one in the order the rules name, over rows read
with DuckDB, exactly as the rules read.
"""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal

import duckdb

INT_CELL = re.compile(r"[+-]?[0-9]+(\.0*)?")
DEC_CELL = re.compile(r"[+-]?[0-9]+(\.[0-9]*)?")
LIMITS = {"bigint": 2**63 - 1, "int": 2**31 - 1}


def convert(cell, kind):
    """(value, ok) for one text cell."""
    if cell is None or cell.strip() == "":
        return None, True
    t = cell.strip()
    if kind == "price":
        if not DEC_CELL.fullmatch(t):
            return None, False
        v = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        return (v, True) if abs(v) < Decimal("100000000") else (None, False)
    if not INT_CELL.fullmatch(t):
        return None, False
    v = int(t.split(".")[0])
    lim = LIMITS[kind]
    return (v, True) if -lim - 1 <= v <= lim else (None, False)


KINDS = (("order_item_id", "bigint"), ("order_id", "bigint"), ("product_id", "bigint"), ("quantity", "int"), ("price", "price"))


def run(root: str):
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT DISTINCT * FROM read_parquet('{root}/order_item_imports.parquet')"
    ).fetchall()
    existing = {r[0] for r in con.execute(f"SELECT order_item_id FROM read_parquet('{root}/order_items.parquet')").fetchall()}
    orders = {r[0] for r in con.execute(f"SELECT order_id FROM read_parquet('{root}/store_orders.parquet')").fetchall()}
    stock = dict(con.execute(f"SELECT product_id, stock FROM read_parquet('{root}/products.parquet')").fetchall())
    books: dict[str, list] = {}
    for r in rows:
        books.setdefault(r[0], []).append(r)
    loaded_ids: set = set()
    outcome = {}
    for wb in sorted(books, key=lambda s: s.encode("utf-8")):
        lines = sorted(books[wb], key=lambda r: r[1])
        ok = True
        typed = []
        for r in lines:
            vals = []
            for (name, kind), cell in zip(KINDS, r[2:]):
                v, good = convert(cell, kind)
                ok &= good
                vals.append(v)
            typed.append(vals)
        ids = [v[0] for v in typed]
        if ok:
            for oid, order, pid, qty, price in typed:
                if oid is None or qty is None or qty < 1 or (price is not None and price < 0):
                    ok = False
                elif oid in existing or oid in loaded_ids or ids.count(oid) > 1:
                    ok = False
                elif (order is not None and order not in orders) or (pid is not None and pid not in stock):
                    ok = False
        if ok:
            tmp = {}
            for oid, order, pid, qty, price in typed:
                if pid is None:
                    continue
                s = tmp.get(pid, stock[pid])
                if s is None:
                    continue
                if s < qty:
                    ok = False
                    break
                tmp[pid] = s - qty
            if ok:
                stock.update(tmp)
                loaded_ids.update(ids)
        outcome[wb] = ("loaded" if ok else "rejected", len(lines), len(lines) if ok else 0)
    return outcome, stock


def add_requests(root: str):
    """Walk the add requests in order; return {request_id: customer_id} accepted."""
    con = duckdb.connect()
    stored = con.execute(f"SELECT DISTINCT customer_id, email, phone FROM read_parquet('{root}/customers.parquet')").fetchall()
    emails = {r[1] for r in stored if r[1] is not None}
    phones = {r[2] for r in stored if r[2] is not None}
    next_id = max(r[0] for r in stored)
    adds = con.execute(
        f"SELECT DISTINCT * FROM read_parquet('{root}/customer_requests.parquet') WHERE action = 'add' "
        "ORDER BY requested_at, request_id"
    ).fetchall()
    out = {}
    for rid, _, _, name, email, phone, city, _ in adds:
        fields = (name, email, phone, city)
        if any(f is None for f in fields):
            continue
        if len(name) > 255 or len(email) > 255 or len(phone) > 20 or len(city) > 255:
            continue
        if email in emails or phone in phones:
            continue
        emails.add(email)
        phones.add(phone)
        next_id += 1
        out[rid] = next_id
    return out


def reservations(root: str):
    """Walk distinct order lines per product in id order; {product: (acc, rej, left)}."""
    con = duckdb.connect()
    stock = dict(con.execute(f"SELECT product_id, stock FROM read_parquet('{root}/products.parquet')").fetchall())
    lines = con.execute(
        f"SELECT DISTINCT order_item_id, product_id, quantity FROM read_parquet('{root}/order_items.parquet') ORDER BY order_item_id"
    ).fetchall()
    left = dict(stock)
    out = {p: [0, 0] for p in stock}
    for _, pid, q in lines:
        if pid not in stock:
            continue
        if q is None or q < 1:
            out[pid][1] += 1
            continue
        s = left[pid]
        if s is None or s >= q:
            out[pid][0] += 1
            if s is not None:
                left[pid] = s - q
        else:
            out[pid][1] += 1
    return {p: (a, r, left[p]) for p, (a, r) in out.items()}


def replay(root: str):
    """Apply the whole request log one call at a time; {customer_id: fields}."""
    con = duckdb.connect()
    people = {r[0]: tuple(r[1:]) for r in con.execute(
        f"SELECT DISTINCT * FROM read_parquet('{root}/customers.parquet')").fetchall()}
    ordered = {r[0] for r in con.execute(
        f"SELECT DISTINCT customer_id FROM read_parquet('{root}/store_orders.parquet') WHERE customer_id IS NOT NULL").fetchall()}
    reqs = con.execute(
        f"SELECT DISTINCT * FROM read_parquet('{root}/customer_requests.parquet') ORDER BY requested_at, request_id"
    ).fetchall()
    next_id = max(people)
    limits = (255, 255, 20, 255)

    def bad(fields):
        return any(f is None or len(f) > n for f, n in zip(fields, limits))

    def clash(who, fields):
        return any(w != who and (p[1] == fields[1] or p[2] == fields[2]) for w, p in people.items())

    for rid, action, cid, name, email, phone, city, _ in reqs:
        fields = (name, email, phone, city)
        if action == "add":
            if not bad(fields) and not clash(None, fields):
                next_id += 1
                people[next_id] = fields
        elif action == "update":
            if cid in people and not bad(fields) and not clash(cid, fields):
                people[cid] = fields
        elif action == "delete":
            if cid in people and cid not in ordered:
                del people[cid]
    return people
