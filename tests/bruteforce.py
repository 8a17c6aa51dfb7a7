"""Plain-Python statements of the ingestion and metric rules, row by row, for small tables.

They follow the written rules directly (``json.loads``, ``decimal``, loops per ticker) and
serve as a brute-force check of the Spark jobs on the sample tables.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

FOLD = str.maketrans("０１２３４５６７８９／－．年月", "0123456789/-.//", "日")


def parse_date(text, rule):
    if text is None:
        return None
    t = re.sub(r"[^0-9/\-]", "", text.translate(FOLD))
    parts = re.split(r"[/\-]", t)
    if len(parts) != 3:
        return None
    try:
        y, m, d = (int(p) for p in parts)
    except ValueError:
        return None
    if rule == "price":
        y = y + 1911 if y <= 300 else y
    else:
        y = y + 1911 if y < 1911 else y
        if not 1990 <= y <= 2100:
            return None
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def parse_number(text, precision, scale):
    if text is None:
        return None
    t = text.replace(",", "").strip()
    try:
        v = Decimal(t)
    except InvalidOperation:
        return None
    if not v.is_finite():
        return None
    q = v.quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    if abs(q) >= Decimal(10) ** (precision - scale):
        return None
    return q


def parse_count(text, bits=64):
    v = parse_number(text, 18, 4)
    if v is None:
        return None
    n = int(v)
    return n if -(2 ** (bits - 1)) <= n < 2 ** (bits - 1) else None


def canonical(t):
    return None if t is None else t.strip().upper()


def usable(row):
    if not row["ok"] or row["body"] is None:
        return None
    try:
        obj = json.loads(row["body"])
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def data_rows(obj, min_cells):
    data = obj.get("data")
    if not isinstance(data, list):
        return []
    out = []
    for pos, e in enumerate(data):
        if isinstance(e, list) and len(e) >= min_cells:
            out.append((pos, [None if c is None else (c if isinstance(c, str) else json.dumps(c)) for c in e]))
    return out


def distinct(rows):
    seen, out = set(), []
    for r in rows:
        k = tuple(r[c] for c in ("ticker", "month", "fetched_at", "ok", "body", "landed_at"))
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def type_price(cells):
    day = parse_date(cells[0], "price")
    close = parse_number(cells[6], 12, 3)
    if day is None or close is None:
        return None
    return {
        "trade_date": day, "volume": parse_count(cells[1]), "amount": parse_count(cells[2]),
        "open": parse_number(cells[3], 12, 3), "high": parse_number(cells[4], 12, 3),
        "low": parse_number(cells[5], 12, 3), "close": close, "trades": parse_count(cells[8], 32),
    }


def clean_prices(responses):
    out = []
    for r in distinct(responses):
        obj = usable(r)
        if obj is None:
            continue
        for pos, cells in data_rows(obj, 9):
            t = type_price(cells)
            if t is not None:
                out.append({"ticker": canonical(r["ticker"]), **t, "fetched_at": r["fetched_at"], "pos": pos,
                            "landed_at": r["landed_at"]})
    return out


def month_status(responses):
    """{(ticker, month): (winner row or None, valid rows, n_failed)}."""
    best, failed = {}, defaultdict(int)
    for r in distinct(responses):
        key = (canonical(r["ticker"]), r["month"])
        obj = usable(r)
        if obj is None:
            failed[key] += 1
            continue
        order = (r["fetched_at"], r["landed_at"], r["body"])
        if key not in best or order > best[key][0]:
            best[key] = (order, r, obj)
    out = {}
    for key in set(best) | set(failed):
        if key in best:
            _, r, obj = best[key]
            valid = sum(1 for _, c in data_rows(obj, 9) if type_price(c) is not None)
            out[key] = (r, valid, failed.get(key, 0), len(data_rows(obj, 9)))
        else:
            out[key] = (None, None, failed[key], None)
    return out


def cutoff(status):
    """Kept (ticker, month) -> valid rows, under the empty-month stop rule."""
    by_ticker = defaultdict(list)
    for (t, m), (r, valid, _, _) in status.items():
        if r is not None:
            by_ticker[t].append((m, valid))
    kept = {}
    for t, months in by_ticker.items():
        seen_valid, empties = False, 0
        for m, valid in sorted(months):
            if valid > 0:
                seen_valid, empties = True, 0
            elif seen_valid:
                empties += 1
                if empties == 2:
                    break
            kept[(t, m)] = valid
    return kept


def ingested_prices(responses, stored):
    """{(ticker, trade_date): close} after a backfill run over ``responses``."""
    status, out = month_status(responses), {(r["ticker"], r["trade_date"]): r["close"] for r in stored}
    newest = sorted((status[k][0] for k in cutoff(status)), key=lambda r: (r["fetched_at"], r["landed_at"]))
    for r in newest:
        for _, cells in data_rows(usable(r), 9):
            if (row := type_price(cells)) is not None:
                out[(canonical(r["ticker"]), row["trade_date"])] = row["close"]
    return out


def dividend_cash(cells):
    """The cash in cell 5, or else in the first later cell that looks like an amount."""
    if parse_number(cells[5], 38, 10) is not None:
        return parse_number(cells[5], 12, 4)
    for c in cells[6:]:
        t = (c or "").replace(",", "").strip()
        if re.fullmatch(r"-?[0-9]+\.[0-9]+", t) and len(t) <= 12:
            return parse_number(t, 12, 4)
    return None


def ingested_dividends(responses, stored):
    """{(ticker, ex_date): cash} after merging ``responses``: payments of one reply add up, a newer reply replaces."""
    out = {(r["ticker"], r["ex_date"]): r["cash_dividend"] for r in stored}
    for r in sorted(distinct(responses), key=lambda r: (r["fetched_at"], r["landed_at"])):
        paid = defaultdict(Decimal)
        for _, cells in data_rows(usable(r) or {}, 6):
            day, cash = parse_date(cells[2], "dividend"), dividend_cash(cells)
            if day is not None and cash is not None:
                paid[(canonical(r["ticker"]), day)] += cash
        out.update(paid)
    return out


def series_metrics(prices, dividends, threshold=0.25, adjust_dividends=False):
    """Every metric of every series row, by (ticker, trade_date)."""
    by_ticker = defaultdict(list)
    for p in prices:
        if p["close"] is not None:
            by_ticker[p["ticker"]].append((p["trade_date"], float(p["close"])))
    div_rows = defaultdict(list)
    for d in dividends:
        div_rows[d["ticker"]].append((d["ex_date"], d["cash_dividend"]))
    out = {}
    for t, rows in by_ticker.items():
        rows.sort()
        div_days = {day for day, _ in div_rows[t]}
        factors, adjusted, factor, prev = [], [], 1.0, None
        for day, close in rows:
            ratio = 1.0 if prev is None or prev == 0 else close / prev
            split = day not in div_days and abs(ratio - 1) >= threshold and 0.1 <= ratio <= 5
            if split:
                factor *= prev / close
            factors.append(factor)
            adjusted.append(round(close * factor, 6))
            prev = close

        def factor_on(day):
            f = 1.0
            for (d0, _), fx in zip(rows, factors):
                if d0 <= day:
                    f = fx
            return f

        cash = []
        for day, c in div_rows[t]:
            if c is None:
                cash.append((day, None))
            else:
                cash.append((day, float(c) * factor_on(day) if adjust_dividends else float(c)))
        day_cash = defaultdict(float)
        for day, c in cash:
            if c is not None:
                day_cash[day] += c
        returns, tri, peak = [], [], None
        log_p = log_t = 0.0
        dd_all = []
        for i, (day, _) in enumerate(rows):
            p = adjusted[i]
            prev_p = adjusted[i - 1] if i else None
            if prev_p is None:
                r = rt = 0.0
            elif prev_p == 0:
                r = rt = None
            else:
                r = p / prev_p - 1
                rt = (p + day_cash.get(day, 0.0)) / prev_p - 1
            returns.append(r)
            if r is not None and r > -1:
                log_p += math.log(1 + r)
            if rt is not None and rt > -1:
                log_t += math.log(1 + rt)
            peak = p if peak is None else max(peak, p)
            dd = None if peak == 0 else p / peak - 1
            dd_all.append(dd)
            window = [x for x in returns[max(0, i - 251): i + 1] if x is not None]
            n = min(i + 1, 252)
            mu = sum(window) / len(window) if window else None
            sd = math.sqrt(sum((x - mu) ** 2 for x in window) / len(window)) if window else None
            trailing = [c for d0, c in cash if c is not None and day - dt.timedelta(days=365) <= d0 <= day]
            d12 = sum(trailing) if trailing else None
            out[(t, day)] = {
                "adjusted_close": p, "daily_return": r, "daily_return_tri": rt,
                "total_return": math.exp(log_p) - 1, "tri_total_return": math.exp(log_t) - 1,
                "vol_252": sd * math.sqrt(252) if n == 252 and sd is not None else None,
                "sharpe_252d": mu / sd * math.sqrt(252) if n == 252 and sd else None,
                "drawdown": dd, "dividend_12m": d12,
                "dividend_yield_12m": None if d12 is None or p == 0 else d12 / p,
            }
        worst = min((x for x in dd_all if x is not None), default=None)
        for day, _ in rows:
            out[(t, day)]["mdd"] = worst
    return out


def drawdown_episodes(series):
    """Episodes from the per-day metrics of ``series_metrics``, walking each ticker in order."""
    by_ticker = defaultdict(list)
    for (t, day), m in series.items():
        by_ticker[t].append((day, m["adjusted_close"], m["drawdown"]))
    out = {}
    for t, rows in by_ticker.items():
        rows.sort()
        episodes = []
        for row in rows:
            if row[2] == 0:
                episodes.append([row])
            elif episodes:
                episodes[-1].append(row)
        for i, ep in enumerate(episodes):
            known = [r for r in ep if r[2] is not None]
            trough = min(known, key=lambda r: (r[2], r[0]))
            if trough[2] >= 0:
                continue
            recovery = episodes[i + 1][0][0] if i + 1 < len(episodes) else None
            out[(t, ep[0][0])] = {
                "peak_close": ep[0][1], "trough_date": trough[0], "trough_close": trough[1], "depth": trough[2],
                "recovery_date": recovery, "days_to_trough": (trough[0] - ep[0][0]).days,
                "days_to_recovery": None if recovery is None else (recovery - ep[0][0]).days,
                "underwater_rows": sum(1 for r in known if r[2] < 0),
            }
    return out
