"""Plain-Python statements of what some jobs compute, for small inputs."""

from __future__ import annotations

import json

HEADER = {"order_id": "s", "user_id": "i", "user_name": "s", "user_email": "s", "user_city": "s",
          "order_date": "s", "total_amount_usd": "n", "total_amount_inr": "n",
          "currency_rate_usd_inr": "n", "ingested_at": "s"}
ITEM = {"product_id": "i", "product_title": "s", "category": "s", "quantity": "i",
        "unit_price_usd": "n", "total_price_usd": "n"}


def _type_ok(kind, x):
    if x is None:
        return True
    if kind == "s":
        return isinstance(x, str)
    if kind == "i":
        return isinstance(x, int) and not isinstance(x, bool) and -2**63 <= x < 2**63
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def _no_constants(name):
    raise ValueError(name)


def classify(body: bytes):
    """(reason or None, parsed object or None) for one message body."""
    try:
        text = body.decode("utf-8")
    except UnicodeDecodeError:
        return "bad_encoding", None
    try:
        obj = json.loads(text, parse_constant=_no_constants)
    except ValueError:
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    for k, kind in HEADER.items():
        if k in obj and not _type_ok(kind, obj[k]):
            return "malformed", None
    items = obj.get("items")
    if items is not None:
        if not isinstance(items, list):
            return "malformed", None
        for it in items:
            if not isinstance(it, dict):
                return "malformed", None
            for k, kind in ITEM.items():
                if k in it and not _type_ok(kind, it[k]):
                    return "malformed", None
    if any(k not in obj for k in HEADER):
        return "missing_field", None
    if "items" in obj and obj["items"] is None:
        return "missing_field", None
    for it in items or []:
        if any(k not in it for k in ITEM):
            return "missing_field", None
    return None, obj


def first_listing(rows):
    best = {}
    for r in sorted(rows, key=lambda r: r["pos"]):
        if r["id"] is not None and r["id"] not in best:
            best[r["id"]] = r
    return best


def build_events(carts, users, products, quotes):
    """The producer's enrichment, one cart row at a time, with a plain left-to-right sum."""
    import datetime as dt
    u = first_listing(users)
    p = first_listing(products)
    latest = max(quotes, key=lambda q: q["fetched_at"]) if quotes else None
    rate = (latest["rates"] or {}).get("INR") if latest else None
    rate = 83.0 if rate is None else rate
    out = []
    for c in carts:
        items = []
        for line in c["products"]:
            prod = p.get(line["productId"] if line else None) or {}
            price = prod.get("price")
            price = 0.0 if price is None else price
            qty = line["quantity"] if line else None
            items.append({
                "product_id": line["productId"] if line else None,
                "product_title": prod.get("title") if prod.get("title") is not None else "unknown",
                "category": prod.get("category") if prod.get("category") is not None else "unknown",
                "quantity": qty, "unit_price_usd": price,
                "total_price_usd": None if qty is None else round(qty * price, 2)})
        s = 0.0
        for it in items:
            if it["total_price_usd"] is not None:
                s = s + it["total_price_usd"]
        user = u.get(c["userId"])
        if user:
            name = user["name"] or {}
            full = f"{name.get('firstname') or ''} {name.get('lastname') or ''}".strip()
            email = user["email"] if user["email"] is not None else ""
            city = (user["address"] or {}).get("city") or ""
        else:
            full, email, city = "", "", ""
        polled = c["polled_at"].astimezone(dt.timezone.utc)
        ingested = polled.strftime("%Y-%m-%dT%H:%M:%S.%f")
        out.append({
            "order_id": f"ORD-{c['id']}-{int(polled.timestamp() // 1)}",
            "user_id": c["userId"], "user_name": full, "user_email": email, "user_city": city,
            "order_date": c["date"] if c["date"] is not None else ingested,
            "items": items, "total_amount_usd": round(s, 2), "total_amount_inr": round(s * rate, 2),
            "currency_rate_usd_inr": rate, "ingested_at": ingested})
    return out
