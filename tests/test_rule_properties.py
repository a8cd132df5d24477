"""Generated event-time and measure texts (valid, near-valid and junk; all made up
here) give the same result in Spark as in a plain Python statement of the rules."""

import datetime as dt
import math
import random
import re

import numpy as np
from pyspark.sql import functions as F

from weatherwire.functions import parse_instant, to_float32

INSTANT = re.compile(r"(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?")
MEASURE = re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*")


def py_instant(text):
    if text is None:
        return None
    m = INSTANT.fullmatch(text)
    if not m or not text.isascii():
        return None
    date, clock, frac, off = m.groups()
    try:
        base = dt.datetime.fromisoformat(f"{date}T{clock or '00:00:00'}")
    except ValueError:
        return None
    if frac:
        base = base.replace(microsecond=int((frac[1:] + "000000")[:6]))
    if off and off != "Z":
        sign = 1 if off[0] == "+" else -1
        base = base - sign * dt.timedelta(hours=int(off[1:3]), minutes=int(off[4:6]))
    return base


def py_measure(text):
    if text is None:
        return None
    s = text.strip()
    low = s.lower()
    if low == "nan":
        return "nan"
    if low.lstrip("+-") in ("inf", "infinity"):
        return -math.inf if low.startswith("-") else math.inf
    if not MEASURE.fullmatch(text) or not text.isascii():
        return None
    return float(np.float32(float(s)))


def _instants(rnd, n):
    out = []
    for _ in range(n):
        y, mo, d = rnd.randint(1900, 2100), rnd.randint(0, 13), rnd.randint(0, 32)
        h, mi, s = rnd.randint(0, 25), rnd.randint(0, 60), rnd.randint(0, 60)
        t = f"{y:04d}-{mo:02d}-{d:02d}"
        if rnd.random() < 0.8:
            t += rnd.choice("T ") + f"{h:02d}:{mi:02d}:{s:02d}"
            if rnd.random() < 0.3:
                t += "." + "".join(rnd.choice("0123456789") for _ in range(rnd.randint(1, 6)))
            t += rnd.choice(["", "Z", f"+{rnd.randint(0, 14):02d}:{rnd.choice([0, 30]):02d}",
                             f"-{rnd.randint(0, 12):02d}:00", "z", " ", "+0300"])
        if rnd.random() < 0.05:
            t = rnd.choice(["bad", "", "1704067200", t[:-1], " " + t, t.replace("-", "/")])
        out.append(t)
    return out


def _measures(rnd, n):
    out = []
    for _ in range(n):
        x = rnd.choice([rnd.uniform(-50, 1100), rnd.uniform(0, 1e5), rnd.randint(-200, 200)])
        t = rnd.choice([f"{x}", f"{x:.1f}", f"{x:e}", f"{x:.3E}", str(int(x))])
        t = rnd.choice(["", " ", "\t"]) + t + rnd.choice(["", " ", "\r\n"])
        if rnd.random() < 0.1:
            t = rnd.choice(["nan", "NaN", "inf", "-Infinity", "1e39", "abc", "1,5", "n/a", "", "1_0", "0x10", "1.5f", "--1"])
        out.append(t)
    return out


def test_instants_match_plain_rules(spark):
    texts = _instants(random.Random(11), 3000)
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", F.convert_timezone(None, F.lit("UTC"), parse_instant(F.col("t"))).alias("u")
    ).collect()
    for r in rows:
        assert r.u == py_instant(r.t), r.t


def test_measures_match_plain_rules(spark):
    texts = _measures(random.Random(13), 3000)
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", to_float32(F.col("t")).alias("v")).collect()
    for r in rows:
        want = py_measure(r.t)
        if want == "nan":
            assert r.v is not None and math.isnan(r.v), r.t
        else:
            assert r.v == want, r.t
